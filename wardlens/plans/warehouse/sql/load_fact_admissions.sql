-- uses: accepted_admissions, load_dim_patient, load_dim_hospital, load_dim_condition
SELECT
    admission_id, patient_id, hospital_id, condition_id,
    CAST(strftime(date_of_admission, '%Y%m%d') AS INTEGER) AS admission_date_id,
    CAST(strftime(discharge_date, '%Y%m%d') AS INTEGER) AS discharge_date_id,
    doctor, insurance_provider, admission_type, room_number, billing_amount, length_of_stay_days, medication,
    test_results
FROM accepted_admissions
JOIN load_dim_patient ON patient_name = name
JOIN load_dim_hospital ON hospital_name = hospital
JOIN load_dim_condition ON condition_name = medical_condition
