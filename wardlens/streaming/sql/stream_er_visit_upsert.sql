-- uses: ingest_er_visits
SELECT DISTINCT ON (visit_id)
    visit_id, source_row, received_at, hospital_name, visit_datetime, urgency_level, total_wait_time_min,
    wait_time_category, benchmark_met, patient_outcome,
    count(*) OVER (PARTITION BY visit_id) AS reports
FROM ingest_er_visits
JOIN (SELECT source_row, received_at FROM er_visits_raw) USING (source_row)
WHERE visit_id IS NOT NULL
ORDER BY received_at DESC, source_row DESC
