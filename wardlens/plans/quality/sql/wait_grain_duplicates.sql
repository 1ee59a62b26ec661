-- uses: ingest_wait_times
SELECT
    indicator, province, data_year, metric,
    count(*) AS row_count,
    count(*) FILTER (reporting_level = 'Provincial') AS provincial_rows,
    count(*) FILTER (reporting_level = 'Regional') AS regional_rows,
    count(DISTINCT indicator_result) AS distinct_results,
    min(indicator_result) AS min_result,
    max(indicator_result) AS max_result
FROM ingest_wait_times
WHERE indicator IS NOT NULL AND province IS NOT NULL AND metric IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
