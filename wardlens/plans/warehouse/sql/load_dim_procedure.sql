-- uses: ingest_wait_times
SELECT
    row_number() OVER (ORDER BY indicator) AS procedure_id,
    indicator AS procedure_name,
    CAST(NULL AS INTEGER) AS benchmark_days,
    CAST(NULL AS VARCHAR) AS procedure_category
FROM ingest_wait_times
WHERE indicator IS NOT NULL
GROUP BY indicator
