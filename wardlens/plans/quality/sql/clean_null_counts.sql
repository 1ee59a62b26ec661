-- uses: ingest_admissions, ingest_er_visits, ingest_wait_times
WITH counted AS (
    SELECT 'admissions' AS dataset, count(*) AS total_rows, count(COLUMNS('(.*)')) AS '\1' FROM ingest_admissions
    UNION ALL BY NAME
    SELECT 'er_visits' AS dataset, count(*) AS total_rows, count(COLUMNS('(.*)')) AS '\1' FROM ingest_er_visits
    UNION ALL BY NAME
    SELECT 'wait_times' AS dataset, count(*) AS total_rows, count(COLUMNS('(.*)')) AS '\1' FROM ingest_wait_times
)
SELECT dataset, column_name, total_rows - filled AS null_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (dataset, total_rows)) INTO NAME column_name VALUE filled)
WHERE filled < total_rows
