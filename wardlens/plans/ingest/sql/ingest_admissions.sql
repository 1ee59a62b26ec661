-- uses: parsed_admissions
SELECT
    row_number() OVER (ORDER BY source_row) AS admission_id,
    source_row, name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
    insurance_provider, billing_amount, room_number, admission_type, discharge_date, medication, test_results,
    length_of_stay_days, age_group
FROM parsed_admissions
WHERE dropped_for IS NULL
