-- uses: complete_visits
SELECT * REPLACE (
    dense_rank() OVER (ORDER BY urgency_level) - 1 AS urgency_level,
    dense_rank() OVER (ORDER BY time_of_day) - 1 AS time_of_day,
    dense_rank() OVER (ORDER BY day_of_week) - 1 AS day_of_week,
    dense_rank() OVER (ORDER BY season) - 1 AS season)
FROM complete_visits
