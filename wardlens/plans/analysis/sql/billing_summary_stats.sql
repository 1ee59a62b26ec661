-- uses: ingest_admissions
SELECT
    count(bill) AS value_count,
    avg(bill) AS mean_billing,
    median(bill) AS median_billing,
    stddev_samp(bill) AS std_billing,
    CASE WHEN count(bill) < 3 THEN NULL WHEN min(bill) = max(bill) THEN 0 ELSE skewness(bill) END AS skew_billing
FROM (SELECT CAST(billing_amount AS DOUBLE) AS bill FROM ingest_admissions)
