-- uses: plausible_patient_records
SELECT row_number() OVER (ORDER BY name) AS patient_id, name AS patient_name, age, age_group, gender, blood_type
FROM (SELECT DISTINCT ON (name) * FROM plausible_patient_records ORDER BY name, admission_id)
