-- uses: ingest_wait_times
SELECT
    (SELECT count(*) FROM wait_times_raw) AS rows_in,
    (SELECT count(*) FROM wait_times_raw) - count(*) AS rows_dropped,
    count(*) AS rows_out,
    min(data_year) AS first_year,
    max(data_year) AS last_year,
    count(DISTINCT province) AS provinces,
    count(DISTINCT indicator) AS indicators,
    count(*) - count(indicator_result) AS null_results,
    100 * avg(CAST(indicator_result IS NULL AS INTEGER)) AS pct_null_results
FROM ingest_wait_times
