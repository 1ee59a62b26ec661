-- The clean admissions that may describe a patient.
-- uses: ingest_admissions
SELECT *
FROM ingest_admissions
WHERE name IS NOT NULL
  AND age BETWEEN 0 AND 120
  AND gender IN ('Male', 'Female', 'Other')
  AND blood_type IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-')
