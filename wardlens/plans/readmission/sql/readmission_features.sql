-- uses: complete_admissions
SELECT * REPLACE (
    dense_rank() OVER (ORDER BY age_group) - 1 AS age_group,
    dense_rank() OVER (ORDER BY gender) - 1 AS gender,
    dense_rank() OVER (ORDER BY blood_type) - 1 AS blood_type,
    dense_rank() OVER (ORDER BY medical_condition) - 1 AS medical_condition,
    dense_rank() OVER (ORDER BY admission_type) - 1 AS admission_type,
    dense_rank() OVER (ORDER BY insurance_provider) - 1 AS insurance_provider,
    dense_rank() OVER (ORDER BY test_results) - 1 AS test_results,
    dense_rank() OVER (ORDER BY medication) - 1 AS medication)
FROM complete_admissions
