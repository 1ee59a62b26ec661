-- (2a + b) // 2b is a / b rounded half up, without leaving whole numbers.
-- uses: accepted_admissions
SELECT
    year(date_of_admission) AS admission_year,
    count(*) AS total_admissions,
    (CAST(200 * sum(billing_amount) AS HUGEINT) + count(*)) // (2 * count(*)) * 0.01 AS avg_billing_cad,
    (20 * sum(length_of_stay_days) + count(*)) // (2 * count(*)) * 0.1 AS avg_los_days,
    (2000 * count(*) FILTER (test_results = 'Normal') + count(*)) // (2 * count(*)) * 0.1 AS pct_normal,
    (2000 * count(*) FILTER (test_results = 'Abnormal') + count(*)) // (2 * count(*)) * 0.1 AS pct_abnormal,
    (2000 * count(*) FILTER (test_results = 'Inconclusive') + count(*)) // (2 * count(*)) * 0.1 AS pct_inconclusive,
    sum(billing_amount) AS total_billing_cad
FROM accepted_admissions
GROUP BY admission_year
