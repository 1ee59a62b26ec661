-- uses: ingest_er_visits
SELECT
    column_name,
    count(minutes) AS value_count,
    avg(minutes) AS mean_min,
    stddev_samp(minutes) AS std_min,
    min(minutes) AS lowest_min,
    quantile_cont(minutes, 0.25) AS q1_min,
    quantile_cont(minutes, 0.5) AS median_min,
    quantile_cont(minutes, 0.75) AS q3_min,
    max(minutes) AS highest_min
FROM unnest(['time_to_registration_min', 'time_to_triage_min', 'time_to_doctor_min', 'total_wait_time_min'])
    AS measures(column_name)
LEFT JOIN (UNPIVOT ingest_er_visits ON COLUMNS('_min$') INTO NAME column_name VALUE minutes) USING (column_name)
GROUP BY column_name
