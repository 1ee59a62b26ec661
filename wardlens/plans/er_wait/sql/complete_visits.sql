-- The visits that have every feature and the target, their categories still as text.
-- uses: ingest_er_visits
SELECT *
FROM (
    SELECT
        source_row, urgency_level, time_of_day, day_of_week, season, facility_beds, nurse_patient_ratio,
        specialist_count, visit_hour, visit_month, total_wait_time_min
    FROM ingest_er_visits
)
WHERE COLUMNS(*) IS NOT NULL
