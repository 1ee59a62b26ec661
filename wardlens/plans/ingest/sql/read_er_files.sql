-- uses: landed_records
SELECT
    line_id,
    file_name,
    field['visit_id'] AS visit_id,
    field['patient_id'] AS patient_id,
    field['hospital_id'] AS hospital_id,
    field['hospital_name'] AS hospital_name,
    field['region'] AS region,
    field['visit_datetime'] AS visit_datetime,
    field['day_of_week'] AS day_of_week,
    field['season'] AS season,
    field['time_of_day'] AS time_of_day,
    field['urgency_level'] AS urgency_level,
    TRY_CAST(regexp_extract(field['nurse_patient_ratio'], '^-?[0-9]{1,9}$') AS INTEGER) AS nurse_patient_ratio,
    TRY_CAST(regexp_extract(field['specialist_count'], '^-?[0-9]{1,9}$') AS INTEGER) AS specialist_count,
    TRY_CAST(regexp_extract(field['facility_beds'], '^-?[0-9]{1,9}$') AS INTEGER) AS facility_beds,
    TRY_CAST(regexp_extract(field['time_to_registration_min'], '^-?[0-9]{1,9}$') AS INTEGER) AS time_to_registration_min,
    TRY_CAST(regexp_extract(field['time_to_triage_min'], '^-?[0-9]{1,9}$') AS INTEGER) AS time_to_triage_min,
    TRY_CAST(regexp_extract(field['time_to_doctor_min'], '^-?[0-9]{1,9}$') AS INTEGER) AS time_to_doctor_min,
    TRY_CAST(regexp_extract(field['total_wait_time_min'], '^-?[0-9]{1,9}$') AS INTEGER) AS total_wait_time_min,
    field['patient_outcome'] AS patient_outcome,
    TRY_CAST(regexp_extract(field['patient_satisfaction'], '^-?[0-9]{1,9}$') AS INTEGER) AS patient_satisfaction
FROM landed_records
WHERE feed = 'er_visits'
