-- uses: ingest_er_visits
SELECT
    urgency_level,
    clinical_order,
    count(source_row) AS visits,
    100 * avg(CAST(benchmark_met AS INTEGER)) AS pct_benchmark_met,
    avg(total_wait_time_min) AS mean_wait_min,
    median(total_wait_time_min) AS median_wait_min,
    stddev_samp(total_wait_time_min) AS std_wait_min
FROM (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4)) AS levels(urgency_level, clinical_order)
LEFT JOIN ingest_er_visits USING (urgency_level)
GROUP BY ALL
