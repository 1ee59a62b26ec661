-- uses: ingest_admissions, ingest_er_visits, ingest_wait_times
WITH counted(dataset, result) AS (
    SELECT 'admissions', unnest([
        ('hospital', 'not_null', count(*) FILTER (hospital IS NULL)),
        ('name', 'max_length', count(*) FILTER (length(name) > 100)),
        ('hospital', 'max_length', count(*) FILTER (length(hospital) > 200)),
        ('doctor', 'max_length', count(*) FILTER (length(doctor) > 200)),
        ('insurance_provider', 'max_length', count(*) FILTER (length(insurance_provider) > 100)),
        ('medication', 'max_length', count(*) FILTER (length(medication) > 100)),
        ('medical_condition', 'max_length', count(*) FILTER (length(medical_condition) > 100))
    ]) FROM ingest_admissions
    UNION ALL
    SELECT 'er_visits', unnest([
        ('patient_id', 'not_null', count(*) FILTER (patient_id IS NULL)),
        ('hospital_name', 'not_null', count(*) FILTER (hospital_name IS NULL)),
        ('day_of_week', 'not_null', count(*) FILTER (day_of_week IS NULL)),
        ('time_of_day', 'not_null', count(*) FILTER (time_of_day IS NULL)),
        ('nurse_patient_ratio', 'non_negative', count(*) FILTER (nurse_patient_ratio < 0)),
        ('specialist_count', 'non_negative', count(*) FILTER (specialist_count < 0)),
        ('facility_beds', 'non_negative', count(*) FILTER (facility_beds < 0)),
        ('visit_id', 'max_length', count(*) FILTER (length(visit_id) > 50)),
        ('patient_id', 'max_length', count(*) FILTER (length(patient_id) > 20)),
        ('hospital_name', 'max_length', count(*) FILTER (length(hospital_name) > 200)),
        ('region', 'max_length', count(*) FILTER (length(region) > 100)),
        ('day_of_week', 'max_length', count(*) FILTER (length(day_of_week) > 10)),
        ('time_of_day', 'max_length', count(*) FILTER (length(time_of_day) > 20)),
        ('patient_outcome', 'max_length', count(*) FILTER (length(patient_outcome) > 50))
    ]) FROM ingest_er_visits
    UNION ALL
    SELECT 'wait_times', unnest([
        ('reporting_level', 'not_null', count(*) FILTER (reporting_level IS NULL)),
        ('reporting_level', 'max_length', count(*) FILTER (length(reporting_level) > 20)),
        ('province', 'max_length', count(*) FILTER (length(province) > 100)),
        ('indicator', 'max_length', count(*) FILTER (length(indicator) > 200)),
        ('unit_of_measurement', 'max_length', count(*) FILTER (length(unit_of_measurement) > 50))
    ]) FROM ingest_wait_times
)
SELECT dataset, result[1] AS column_name, result[2] AS rule_kind, result[3] AS bad_rows, bad_rows = 0 AS passed
FROM counted
