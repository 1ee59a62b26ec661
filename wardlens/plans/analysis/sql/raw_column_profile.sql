WITH admissions AS (
    -- NaN is found by its text: Parquet statistics leave it out, so DuckDB may skip a test on the number.
    SELECT * EXCLUDE (source_row, received_at)
        REPLACE (IF(CAST(billing_amount AS VARCHAR) LIKE '%nan', NULL, billing_amount) AS billing_amount)
    FROM admissions_raw
), counted AS (
    SELECT 'admissions_raw' AS table_name, [count(*), count(COLUMNS('(.*)')), count(DISTINCT COLUMNS('(.*)'))] AS '\1'
    FROM admissions
    UNION ALL BY NAME
    SELECT 'er_visits_raw' AS table_name, [count(*), count(COLUMNS('(.*)')), count(DISTINCT COLUMNS('(.*)'))] AS '\1'
    FROM (SELECT * EXCLUDE (source_row, received_at) FROM er_visits_raw)
    UNION ALL BY NAME
    SELECT 'wait_times_raw' AS table_name, [count(*), count(COLUMNS('(.*)')), count(DISTINCT COLUMNS('(.*)'))] AS '\1'
    FROM (SELECT * EXCLUDE (source_row, received_at) FROM wait_times_raw)
)
SELECT
    table_name,
    column_name,
    counts[1] AS total_rows,
    counts[1] - counts[2] AS null_rows,
    counts[3] AS distinct_values,
    counts[2] = 0 AS all_null
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
