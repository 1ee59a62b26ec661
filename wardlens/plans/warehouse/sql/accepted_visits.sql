-- The clean visits that the fact holds.
-- uses: ingest_er_visits
SELECT DISTINCT ON (visit_id) *
FROM ingest_er_visits
WHERE COLUMNS(['visit_id', 'patient_id', 'hospital_name', 'region', 'day_of_week', 'season', 'time_of_day']) IS NOT NULL
  AND urgency_level IN ('Critical', 'High', 'Medium', 'Low')
  AND coalesce(patient_satisfaction, 1) BETWEEN 1 AND 5
  AND coalesce(COLUMNS(['nurse_patient_ratio', 'specialist_count', 'facility_beds']), 0) >= 0
ORDER BY visit_id, source_row
