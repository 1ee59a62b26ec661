-- uses: plausible_patient_records
WITH loads AS (
    SELECT records.*, IF(received_at < TIMESTAMP '2024-01-01', 1, 2) AS load_number
    FROM plausible_patient_records AS records
    JOIN admissions_raw USING (source_row)
)
SELECT
    row_number() OVER (ORDER BY load_number, name) AS patient_id,
    name AS patient_name, age, age_group, gender, blood_type, load_number
FROM (SELECT DISTINCT ON (name) * FROM loads ORDER BY load_number, source_row)
