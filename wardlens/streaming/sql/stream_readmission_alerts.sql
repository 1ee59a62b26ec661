-- uses: ingest_admissions
SELECT
    source_row, name, discharge_date,
    lead(source_row) OVER stays AS next_source_row,
    lead(date_of_admission) OVER stays AS next_admission_date,
    next_admission_date - discharge_date AS days_to_readmission
FROM ingest_admissions
WHERE name IS NOT NULL AND date_of_admission IS NOT NULL
WINDOW stays AS (PARTITION BY name ORDER BY date_of_admission, source_row)
QUALIFY days_to_readmission BETWEEN 0 AND 30
