-- uses: landed_records
SELECT
    line_id,
    file_name,
    field['name'] AS name,
    TRY_CAST(regexp_extract(field['age'], '^-?[0-9]{1,9}$') AS INTEGER) AS age,
    field['gender'] AS gender,
    field['blood_type'] AS blood_type,
    field['medical_condition'] AS medical_condition,
    field['date_of_admission'] AS date_of_admission,
    field['doctor'] AS doctor,
    field['hospital'] AS hospital,
    field['insurance_provider'] AS insurance_provider,
    TRY_CAST(regexp_extract(field['billing_amount'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS billing_amount,
    TRY_CAST(regexp_extract(field['room_number'], '^-?[0-9]{1,9}$') AS INTEGER) AS room_number,
    field['admission_type'] AS admission_type,
    field['discharge_date'] AS discharge_date,
    field['medication'] AS medication,
    field['test_results'] AS test_results
FROM landed_records
WHERE feed = 'admissions'
