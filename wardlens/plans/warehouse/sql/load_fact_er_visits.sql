-- uses: accepted_visits, load_dim_hospital, load_dim_region
SELECT
    visit_id, patient_id, hospitals.hospital_id, region_id,
    CAST(strftime(visit_date, '%Y%m%d') AS INTEGER) AS visit_date_id,
    visit_hour, visit_year, visit_month, day_of_week, season, time_of_day, urgency_level,
    nurse_patient_ratio, specialist_count, visits.facility_beds,
    time_to_registration_min, time_to_triage_min, time_to_doctor_min, total_wait_time_min,
    wait_time_category, benchmark_met, patient_outcome, patient_satisfaction
FROM accepted_visits AS visits
JOIN load_dim_hospital AS hospitals USING (hospital_name)
JOIN load_dim_region ON region_name = visits.region AND province IS NULL
