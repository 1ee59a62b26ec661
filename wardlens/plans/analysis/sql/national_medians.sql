-- Every reported national median for hips and knees.
-- uses: ingest_wait_times
SELECT source_row, indicator AS procedure_name, data_year, indicator_result AS p50_wait_days
FROM ingest_wait_times
WHERE province = 'Canada' AND reporting_level = 'National' AND metric = '50th Percentile'
  AND indicator IN ('Hip Replacement', 'Knee Replacement') AND indicator_result IS NOT NULL
