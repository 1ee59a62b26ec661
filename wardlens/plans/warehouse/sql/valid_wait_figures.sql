-- The clean figures that meet the fact's constraints, with the rank of their reporting level.
-- uses: ingest_wait_times
SELECT *, coalesce(list_position(['Provincial', 'Regional', 'National'], reporting_level), 4) AS preference
FROM ingest_wait_times
WHERE COLUMNS(['reporting_level', 'province', 'indicator', 'metric']) IS NOT NULL
  AND data_year BETWEEN 2008 AND 2030
  AND coalesce(indicator_result, 0) >= 0
