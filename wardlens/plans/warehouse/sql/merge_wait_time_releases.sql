-- uses: valid_wait_figures
SELECT DISTINCT ON (indicator, province, data_year, metric)
    indicator, province, data_year, metric, reporting_level, unit_of_measurement, indicator_result, source_row,
    received_at
FROM valid_wait_figures
JOIN (SELECT source_row, received_at FROM wait_times_raw) USING (source_row)
ORDER BY preference, received_at DESC, source_row
