-- Where each file has its feed's required columns, and which it lacks.
-- uses: landed_fields
WITH required AS (
    SELECT 'admissions' AS feed, name, name AS header
    FROM unnest([
        'name', 'age', 'gender', 'blood_type', 'medical_condition', 'date_of_admission', 'doctor', 'hospital',
        'insurance_provider', 'billing_amount', 'room_number', 'admission_type', 'discharge_date', 'medication',
        'test_results']) AS names(name)
    UNION ALL
    SELECT 'er_visits', * FROM (VALUES
        ('visit_id', 'Visit ID'),
        ('patient_id', 'Patient ID'),
        ('hospital_id', 'Hospital ID'),
        ('hospital_name', 'Hospital Name'),
        ('region', 'Region'),
        ('visit_datetime', 'Visit Date'),
        ('day_of_week', 'Day of Week'),
        ('season', 'Season'),
        ('time_of_day', 'Time of Day'),
        ('urgency_level', 'Urgency Level'),
        ('nurse_patient_ratio', 'Nurse-to-Patient Ratio'),
        ('specialist_count', 'Specialist Availability'),
        ('facility_beds', 'Facility Size (Beds)'),
        ('time_to_registration_min', 'Time to Registration (min)'),
        ('time_to_triage_min', 'Time to Triage (min)'),
        ('time_to_doctor_min', 'Time to Medical Professional (min)'),
        ('total_wait_time_min', 'Total Wait Time (min)'),
        ('patient_outcome', 'Patient Outcome'),
        ('patient_satisfaction', 'Patient Satisfaction'))
    UNION ALL
    SELECT 'wait_times', replace(lower(header), ' ', '_'), header
    FROM unnest([
        'Reporting level', 'Province', 'Region', 'Indicator', 'Metric', 'Data year', 'Unit of measurement',
        'Indicator result']) AS headers(header)
), headers AS (
    SELECT feed, file_name, any_value(fields) FILTER (line = 0) AS written
    FROM landed_fields
    GROUP BY ALL
), located AS (
    SELECT
        feed, file_name, name, len(written) AS width,
        list_position(IF(feed != 'admissions', written, list_transform(written, lambda title: regexp_replace(
            replace(lower(regexp_replace(title, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ' ', '_'),
            '[^a-z0-9_]', '', 'g'))), header) AS place
    FROM headers
    JOIN required USING (feed)
)
SELECT
    feed, file_name, width,
    map_from_entries(list((name, place))) AS places,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (place IS NULL), '') AS missing_columns
FROM located
GROUP BY ALL
