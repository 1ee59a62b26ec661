-- uses: ingest_er_visits, ingest_wait_times
SELECT row_number() OVER (ORDER BY province IS NULL, region_name) AS region_id, *, 'Canada' AS country
FROM (SELECT province AS region_name, province FROM ingest_wait_times UNION SELECT region, NULL FROM ingest_er_visits)
WHERE region_name IS NOT NULL
