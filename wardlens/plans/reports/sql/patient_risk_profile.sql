-- (2a + b) // 2b is a / b rounded half up, without leaving whole numbers.
-- uses: accepted_admissions, load_dim_patient
WITH totals AS (
    SELECT
        patients.age_group,
        admission_type,
        count(*) AS n,
        count(*) FILTER (test_results = 'Abnormal') AS abnormal,
        CAST(100 * sum(billing_amount) AS HUGEINT) AS cents,
        sum(length_of_stay_days) AS days,
        sum(n) OVER () AS all_n,
        sum(abnormal) OVER () AS all_abnormal
    FROM accepted_admissions
    JOIN load_dim_patient AS patients ON patient_name = name
    GROUP BY patients.age_group, admission_type
)
SELECT
    age_group,
    admission_type,
    n AS total_patients,
    abnormal AS abnormal_count,
    (2000 * abnormal + n) // (2 * n) * 0.1 AS pct_abnormal,
    CAST((2000 * all_abnormal + all_n) // (2 * all_n) AS BIGINT) * 0.1 AS overall_pct_abnormal,
    pct_abnormal - overall_pct_abnormal AS pct_points_vs_average,
    (2 * cents + n) // (2 * n) * 0.01 AS avg_billing_cad,
    (20 * days + n) // (2 * n) * 0.1 AS avg_los_days,
    IF(pct_points_vs_average >= 5, 'High Risk', IF(pct_points_vs_average >= 0, 'Above Average', 'Normal Range'))
        AS risk_tier
FROM totals
WHERE n >= 100
