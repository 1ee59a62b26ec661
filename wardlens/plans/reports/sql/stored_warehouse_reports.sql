-- uses: yearly_admission_kpis, er_performance_by_region, billing_by_condition, provincial_wait_trends
-- uses: patient_risk_profile
WITH report_rows AS (
    SELECT 'yearly_admission_kpis' AS report, admission_year::VARCHAR AS row_key, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM yearly_admission_kpis)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (admission_year)))
    UNION ALL
    SELECT 'er_performance_by_region', concat_ws('|', region, urgency_level), column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM er_performance_by_region)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (region, urgency_level)))
    UNION ALL
    SELECT 'billing_by_condition', concat_ws('|', condition_name, admission_type), column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM billing_by_condition)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (condition_name, admission_type)))
    UNION ALL
    SELECT 'provincial_wait_trends', concat_ws('|', province, procedure_name, data_year), column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM provincial_wait_trends)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (province, procedure_name, data_year)))
    UNION ALL
    SELECT 'patient_risk_profile', concat_ws('|', age_group, admission_type), column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_risk_profile)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (age_group, admission_type)))
)
SELECT
    report, row_key, column_name,
    try_cast(cell AS DECIMAL(22, 2)) AS number_value,
    IF(number_value IS NULL, cell, NULL) AS text_value
FROM report_rows
