-- The clean admissions that the fact holds.
-- uses: ingest_admissions, plausible_patient_records
SELECT *
FROM ingest_admissions
WHERE name IN (SELECT name FROM plausible_patient_records)
  AND COLUMNS(['hospital', 'medical_condition', 'date_of_admission', 'discharge_date', 'billing_amount']) IS NOT NULL
  AND admission_type IN ('Elective', 'Urgent', 'Emergency')
  AND test_results IN ('Normal', 'Abnormal', 'Inconclusive')
