-- uses: ingest_admissions
SELECT
    row_number() OVER (ORDER BY medical_condition) AS condition_id,
    medical_condition AS condition_name,
    first(medication ORDER BY admission_id) AS typical_medication
FROM ingest_admissions
WHERE medical_condition IS NOT NULL
GROUP BY medical_condition
