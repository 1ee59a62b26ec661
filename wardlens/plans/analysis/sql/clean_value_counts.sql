-- uses: ingest_admissions, ingest_er_visits, ingest_wait_times
WITH chosen AS (
    SELECT 'admissions' AS dataset, age_group, blood_type FROM ingest_admissions
    UNION ALL BY NAME
    SELECT 'er_visits' AS dataset, wait_time_category, urgency_level FROM ingest_er_visits
    UNION ALL BY NAME
    SELECT 'wait_times' AS dataset, indicator, metric, unit_of_measurement FROM ingest_wait_times
)
SELECT
    dataset, column_name, value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY dataset, column_name ORDER BY row_count DESC, value) AS frequency_rank
FROM (UNPIVOT chosen ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE value)
GROUP BY dataset, column_name, value
