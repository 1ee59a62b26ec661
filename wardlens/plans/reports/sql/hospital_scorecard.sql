-- uses: load_dim_hospital, load_fact_admissions, readmission_labels, accepted_visits
WITH admitted AS (
    SELECT
        hospital_name,
        source,
        count(admission_id) AS admissions,
        count(DISTINCT patient_id) AS patients,
        coalesce(sum(billing_amount), 0) AS total_billing,
        count(*) FILTER (readmitted_30d = 1) AS readmissions,
        100 * avg(readmitted_30d) AS pct_readmitted
    FROM load_dim_hospital
    LEFT JOIN load_fact_admissions USING (hospital_id)
    LEFT JOIN readmission_labels USING (admission_id)
    GROUP BY ALL
)
SELECT
    admitted.*,
    count(visit_id) AS er_visits,
    avg(total_wait_time_min) AS avg_er_wait_min,
    100 * avg(CAST(benchmark_met AS INTEGER)) AS pct_benchmark_met
FROM admitted
LEFT JOIN accepted_visits USING (hospital_name)
GROUP BY ALL
