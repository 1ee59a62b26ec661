-- The labelled admissions that have every feature, their categories still as text.
-- uses: ingest_admissions, readmission_labels
SELECT *
FROM (
    SELECT
        admission_id, age, age_group, gender, blood_type, medical_condition, admission_type, insurance_provider,
        length_of_stay_days, billing_amount, test_results, medication, readmitted_30d
    FROM ingest_admissions
    JOIN readmission_labels USING (admission_id)
)
WHERE COLUMNS(*) IS NOT NULL
