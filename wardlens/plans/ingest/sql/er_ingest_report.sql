-- uses: ingest_er_visits
SELECT
    (SELECT count(*) FROM er_visits_raw) AS rows_in,
    (SELECT count(*) FROM er_visits_raw) - count(*) AS rows_dropped,
    count(*) AS rows_out,
    count(*) FILTER (raw.time_to_registration_min < 0) AS negative_registration,
    count(*) FILTER (raw.time_to_triage_min < 0) AS negative_triage,
    count(*) FILTER (raw.time_to_doctor_min < 0) AS negative_doctor,
    count(*) FILTER (raw.total_wait_time_min < 0) AS negative_total,
    min(visit_date) AS first_visit,
    max(visit_date) AS last_visit,
    avg(clean.total_wait_time_min) AS avg_total_wait_min,
    avg(clean.time_to_doctor_min) AS avg_time_to_doctor_min,
    count(*) FILTER (benchmark_met) AS benchmark_met_visits,
    100 * avg(CAST(benchmark_met AS INTEGER)) AS pct_benchmark_met
FROM ingest_er_visits AS clean
JOIN er_visits_raw AS raw USING (source_row)
