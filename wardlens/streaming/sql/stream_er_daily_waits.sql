-- uses: ingest_er_visits
SELECT
    visit_date, region, urgency_level,
    count(*) AS visits,
    avg(total_wait_time_min) AS avg_total_wait_min,
    max(total_wait_time_min) AS max_wait_min,
    100 * avg(CAST(benchmark_met AS INTEGER)) AS pct_benchmark_met
FROM ingest_er_visits
WHERE region IS NOT NULL AND urgency_level IS NOT NULL
GROUP BY ALL
