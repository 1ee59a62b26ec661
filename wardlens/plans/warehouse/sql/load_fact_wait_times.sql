-- uses: accepted_wait_figures, load_dim_procedure, load_dim_region
SELECT
    row_number() OVER (ORDER BY preference, source_row) AS wait_time_id,
    procedure_id, region_id, reporting_level, data_year, metric, unit_of_measurement, indicator_result
FROM accepted_wait_figures
JOIN load_dim_procedure ON procedure_name = indicator
JOIN load_dim_region USING (province)
