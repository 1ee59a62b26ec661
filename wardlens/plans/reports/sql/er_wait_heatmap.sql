-- uses: accepted_visits
SELECT
    day_of_week,
    day_order,
    avg(total_wait_time_min) FILTER (time_of_day = 'Morning') AS avg_morning_min,
    avg(total_wait_time_min) FILTER (time_of_day = 'Afternoon') AS avg_afternoon_min,
    avg(total_wait_time_min) FILTER (time_of_day = 'Evening') AS avg_evening_min,
    avg(total_wait_time_min) FILTER (time_of_day = 'Night') AS avg_night_min,
    count(total_wait_time_min) FILTER (time_of_day IN ('Morning', 'Afternoon', 'Evening', 'Night')) AS measured_visits
FROM (
    SELECT
        unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_of_week,
        unnest(range(7)) AS day_order
)
LEFT JOIN accepted_visits USING (day_of_week)
GROUP BY day_of_week, day_order
