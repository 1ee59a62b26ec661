-- uses: ingest_admissions
SELECT
    medical_condition,
    count(length_of_stay_days) AS stays,
    quantile_cont(length_of_stay_days, 0.25) AS q1_days,
    quantile_cont(length_of_stay_days, 0.5) AS median_days,
    quantile_cont(length_of_stay_days, 0.75) AS q3_days,
    avg(length_of_stay_days) AS mean_days,
    stddev_samp(length_of_stay_days) AS std_days,
    row_number() OVER (ORDER BY median_days DESC NULLS LAST, medical_condition) AS display_order
FROM ingest_admissions
WHERE medical_condition IS NOT NULL
GROUP BY medical_condition
