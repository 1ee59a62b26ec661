-- uses: ingest_wait_times
SELECT
    source_row, indicator, province, data_year,
    indicator_result AS p50_wait_days,
    row_number() OVER (PARTITION BY indicator, province ORDER BY data_year, source_row) AS point_number
FROM ingest_wait_times
WHERE province != 'Canada' AND reporting_level = 'Provincial' AND metric = '50th Percentile'
  AND indicator IN ('Hip Replacement', 'Knee Replacement') AND indicator_result IS NOT NULL
