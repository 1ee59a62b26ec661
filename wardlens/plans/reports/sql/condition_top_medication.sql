-- uses: ingest_admissions
SELECT DISTINCT ON (medical_condition)
    medical_condition,
    medication AS top_medication,
    count(medication) AS medication_admissions,
    sum(count(*)) OVER (PARTITION BY medical_condition) AS admissions
FROM ingest_admissions
WHERE medical_condition IS NOT NULL
GROUP BY medical_condition, medication
ORDER BY medication_admissions DESC, medication
