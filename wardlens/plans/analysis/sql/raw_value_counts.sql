WITH chosen AS (
    SELECT 'admissions_raw' AS table_name, medical_condition, admission_type, test_results, insurance_provider
    FROM admissions_raw
    UNION ALL BY NAME
    SELECT 'er_visits_raw' AS table_name, urgency_level, region, patient_outcome FROM er_visits_raw
    UNION ALL BY NAME
    SELECT 'wait_times_raw' AS table_name, province, indicator, metric, data_year FROM wait_times_raw
)
SELECT
    table_name, column_name, raw_value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, raw_value) AS frequency_rank
FROM (UNPIVOT chosen ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE raw_value)
GROUP BY table_name, column_name, raw_value
