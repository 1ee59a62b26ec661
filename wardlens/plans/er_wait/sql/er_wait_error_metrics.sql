-- uses: complete_visits
WITH predicted AS (
    SELECT
        total_wait_time_min AS actual,
        avg(actual) OVER (PARTITION BY urgency_level) AS by_urgency,
        avg(actual) OVER (PARTITION BY urgency_level, time_of_day) AS by_urgency_and_time
    FROM complete_visits
)
SELECT
    baseline,
    count(actual) AS visits,
    avg(abs(guess - actual)) AS mae,
    sqrt(avg(pow(guess - actual, 2))) AS rmse,
    1 - avg(pow(guess - actual, 2)) / nullif(var_pop(actual), 0) AS r2
FROM unnest(['by_urgency', 'by_urgency_and_time']) AS baselines(baseline)
LEFT JOIN (UNPIVOT predicted ON by_urgency, by_urgency_and_time INTO NAME baseline VALUE guess) USING (baseline)
GROUP BY baseline
