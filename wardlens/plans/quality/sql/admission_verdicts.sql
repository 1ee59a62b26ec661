-- One row per clean admission and check: whether it is broken, and the value tested.
-- uses: ingest_admissions
SELECT source_row, verdicts.* REPLACE (broken AND source_row IS NOT NULL AS broken)
FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY source_row) AS occurrence FROM ingest_admissions
    UNION ALL BY NAME
    SELECT NULL AS source_row  -- keeps the checks listed when there are no rows
), LATERAL (VALUES
    ('admission_id', 'not_null', admission_id IS NULL, NULL, NULL),
    ('name', 'not_null', name IS NULL, NULL, NULL),
    ('age', 'not_null', age IS NULL, NULL, NULL),
    ('gender', 'not_null', gender IS NULL, NULL, NULL),
    ('medical_condition', 'not_null', medical_condition IS NULL, NULL, NULL),
    ('date_of_admission', 'not_null', date_of_admission IS NULL, NULL, NULL),
    ('discharge_date', 'not_null', discharge_date IS NULL, NULL, NULL),
    ('billing_amount', 'not_null', billing_amount IS NULL, NULL, NULL),
    ('admission_type', 'not_null', admission_type IS NULL, NULL, NULL),
    ('test_results', 'not_null', test_results IS NULL, NULL, NULL),
    ('gender', 'in_set', coalesce(gender, '') NOT IN ('Male', 'Female', 'Other'), NULL, gender),
    ('admission_type', 'in_set', coalesce(admission_type, '') NOT IN ('Elective', 'Urgent', 'Emergency'),
        NULL, admission_type),
    ('test_results', 'in_set', coalesce(test_results, '') NOT IN ('Normal', 'Abnormal', 'Inconclusive'),
        NULL, test_results),
    ('medical_condition', 'in_set',
        coalesce(medical_condition, '') NOT IN ('Arthritis', 'Asthma', 'Cancer', 'Diabetes', 'Hypertension', 'Obesity'),
        NULL, medical_condition),
    ('blood_type', 'in_set', coalesce(blood_type, '') NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-'),
        NULL, blood_type),
    ('age', 'min', age < 0, age, NULL),
    ('age', 'max', age > 120, age, NULL),
    ('billing_amount', 'min', billing_amount < 0, billing_amount, NULL),
    ('length_of_stay_days', 'min', length_of_stay_days < 0, length_of_stay_days, NULL),
    ('length_of_stay_days', 'max', length_of_stay_days > 365, length_of_stay_days, NULL),
    ('admission_id', 'unique', occurrence > 1, NULL, NULL)
) AS verdicts(column_name, check_kind, broken, number, label)
