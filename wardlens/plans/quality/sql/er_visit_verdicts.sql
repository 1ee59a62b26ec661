-- One row per clean visit and check: whether it is broken, and the value tested.
-- uses: ingest_er_visits
SELECT source_row, verdicts.* REPLACE (broken AND source_row IS NOT NULL AS broken)
FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY source_row) AS occurrence FROM ingest_er_visits
    UNION ALL BY NAME
    SELECT NULL AS source_row  -- keeps the checks listed when there are no rows
), LATERAL (VALUES
    ('visit_id', 'not_null', visit_id IS NULL, NULL, NULL),
    ('urgency_level', 'not_null', urgency_level IS NULL, NULL, NULL),
    ('total_wait_time_min', 'not_null', total_wait_time_min IS NULL, NULL, NULL),
    ('visit_date', 'not_null', visit_date IS NULL, NULL, NULL),
    ('region', 'not_null', region IS NULL, NULL, NULL),
    ('urgency_level', 'in_set', coalesce(urgency_level, '') NOT IN ('Critical', 'High', 'Medium', 'Low'),
        NULL, urgency_level),
    ('season', 'in_set', coalesce(season, '') NOT IN ('Spring', 'Summer', 'Fall', 'Winter'), NULL, season),
    ('total_wait_time_min', 'min', total_wait_time_min < 0, total_wait_time_min, NULL),
    ('total_wait_time_min', 'max', total_wait_time_min > 1440, total_wait_time_min, NULL),
    ('visit_hour', 'min', visit_hour < 0, visit_hour, NULL),
    ('visit_hour', 'max', visit_hour > 23, visit_hour, NULL),
    ('visit_month', 'min', visit_month < 1, visit_month, NULL),
    ('visit_month', 'max', visit_month > 12, visit_month, NULL),
    ('patient_satisfaction', 'min', patient_satisfaction < 1, patient_satisfaction, NULL),
    ('patient_satisfaction', 'max', patient_satisfaction > 5, patient_satisfaction, NULL),
    ('time_to_registration_min', 'min', time_to_registration_min < 0, time_to_registration_min, NULL),
    ('time_to_triage_min', 'min', time_to_triage_min < 0, time_to_triage_min, NULL),
    ('time_to_doctor_min', 'min', time_to_doctor_min < 0, time_to_doctor_min, NULL),
    ('visit_id', 'unique', occurrence > 1, NULL, NULL)
) AS verdicts(column_name, check_kind, broken, number, label)
