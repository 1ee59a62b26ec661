-- uses: ingest_admissions
SELECT
    admission_id, name, date_of_admission, discharge_date,
    CASE WHEN name IS NOT NULL THEN
        lead(date_of_admission) OVER (PARTITION BY name ORDER BY date_of_admission NULLS LAST, admission_id)
    END AS next_admission_date,
    next_admission_date - discharge_date AS days_to_readmission,
    IF(days_to_readmission BETWEEN 0 AND 30, 1, 0) AS readmitted_30d
FROM ingest_admissions
