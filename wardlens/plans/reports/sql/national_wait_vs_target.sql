-- uses: national_medians
SELECT DISTINCT ON (procedure_name)
    procedure_name,
    data_year AS latest_year,
    p50_wait_days,
    182 AS target_days,
    p50_wait_days - 182 AS days_over_target,
    p50_wait_days <= 182 AS within_target
FROM national_medians
ORDER BY data_year DESC, source_row
