-- (2a + b) // 2b is a / b rounded half up, without leaving whole numbers.
-- uses: accepted_visits
SELECT
    region,
    urgency_level,
    count(*) AS total_visits,
    (20 * sum(total) + count(total)) // (2 * count(total)) * 0.1 AS avg_total_wait_min,
    (20 * sum(doctor) + count(doctor)) // (2 * count(doctor)) * 0.1 AS avg_time_to_doctor_min,
    count(*) FILTER (benchmark_met) AS visits_meeting_benchmark,
    (2000 * visits_meeting_benchmark + count(*)) // (2 * count(*)) * 0.1 AS pct_benchmark_met,
    min(total) AS min_wait_min,
    max(total) AS max_wait_min,
    IF(avg(total) <= 60, 'Good', IF(avg(total) <= 120, 'Acceptable', 'Needs Improvement')) AS performance_rating
FROM (SELECT *, total_wait_time_min AS total, time_to_doctor_min AS doctor FROM accepted_visits)
GROUP BY region, urgency_level
