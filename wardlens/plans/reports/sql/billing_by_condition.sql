-- (2a + b) // 2b is a / b rounded half up, without leaving whole numbers.
-- uses: accepted_admissions
SELECT
    medical_condition AS condition_name,
    admission_type,
    count(*) AS total_admissions,
    (CAST(200 * sum(billing_amount) AS HUGEINT) + count(*)) // (2 * count(*)) * 0.01 AS avg_billing_cad,
    min(billing_amount) AS min_billing_cad,
    max(billing_amount) AS max_billing_cad,
    sum(billing_amount) AS total_billing_cad,
    (20 * sum(length_of_stay_days) + count(*)) // (2 * count(*)) * 0.1 AS avg_los_days,
    rank() OVER (PARTITION BY admission_type ORDER BY total_billing_cad / total_admissions DESC)
        AS billing_rank_within_type
FROM accepted_admissions
GROUP BY medical_condition, admission_type
