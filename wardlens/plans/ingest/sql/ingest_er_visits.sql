WITH tidied AS (
    SELECT
        source_row, visit_id, patient_id, hospital_id, hospital_name,
        nurse_patient_ratio, specialist_count, facility_beds, patient_satisfaction,
        nullif(array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(
                    COLUMNS('^(region|day_of_week|season|time_of_day|urgency_level|patient_outcome)$'),
                    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                '\pL+|\PL+'),
            lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS '\1',
        nullif(greatest(COLUMNS('^(.*_min)$'), -1), -1) AS '\1',
        TRY_CAST(regexp_extract(
            visit_datetime,
            '^[\pZ\t-\r\x85]*(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)[\pZ\t-\r\x85]*$', 1
        ) AS TIMESTAMP) AS arrived
    FROM er_visits_raw
)
SELECT
    source_row, visit_id, patient_id, hospital_id, hospital_name, region, arrived AS visit_datetime,
    day_of_week, season, time_of_day, urgency_level, nurse_patient_ratio, specialist_count, facility_beds,
    time_to_registration_min, time_to_triage_min, time_to_doctor_min, total_wait_time_min,
    patient_outcome, patient_satisfaction,
    CAST(arrived AS DATE) AS visit_date,
    CAST(year(arrived) AS INTEGER) AS visit_year,
    CAST(month(arrived) AS INTEGER) AS visit_month,
    CAST(hour(arrived) AS INTEGER) AS visit_hour,
    CASE
        WHEN total_wait_time_min IS NULL THEN 'Unknown'
        WHEN total_wait_time_min <= 30 THEN 'Fast (<=30 min)'
        WHEN total_wait_time_min <= 120 THEN 'Moderate (31-120 min)'
        WHEN total_wait_time_min <= 240 THEN 'Slow (121-240 min)'
        ELSE 'Critical (>240 min)'
    END AS wait_time_category,
    coalesce(
        time_to_doctor_min <= MAP {'Critical': 0, 'High': 15, 'Medium': 30, 'Low': 60}[urgency_level], false
    ) AS benchmark_met
FROM tidied
WHERE year(arrived) > 0
