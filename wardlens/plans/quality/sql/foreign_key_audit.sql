-- uses: ingest_admissions, ingest_er_visits, ingest_wait_times
-- uses: load_dim_date, load_dim_patient, load_dim_hospital, load_dim_condition, load_dim_region, load_dim_procedure
WITH counted(fact_table, key_column, candidate_rows, filled, matched) AS (
    SELECT 'fact_admissions', 'patient_id', count(*), count(name),
        count(*) FILTER (name IN (SELECT patient_name FROM load_dim_patient)) FROM ingest_admissions
    UNION ALL
    SELECT 'fact_admissions', 'hospital_id', count(*), count(hospital),
        count(*) FILTER (hospital IN (SELECT hospital_name FROM load_dim_hospital)) FROM ingest_admissions
    UNION ALL
    SELECT 'fact_admissions', 'condition_id', count(*), count(medical_condition),
        count(*) FILTER (medical_condition IN (SELECT condition_name FROM load_dim_condition)) FROM ingest_admissions
    UNION ALL
    SELECT 'fact_admissions', 'admission_date_id', count(*), count(date_of_admission),
        count(*) FILTER (date_of_admission IN (SELECT full_date FROM load_dim_date)) FROM ingest_admissions
    UNION ALL
    SELECT 'fact_admissions', 'discharge_date_id', count(*), count(discharge_date),
        count(*) FILTER (discharge_date IN (SELECT full_date FROM load_dim_date)) FROM ingest_admissions
    UNION ALL
    SELECT 'fact_er_visits', 'hospital_id', count(*), count(hospital_name),
        count(*) FILTER (hospital_name IN (SELECT hospital_name FROM load_dim_hospital)) FROM ingest_er_visits
    UNION ALL
    SELECT 'fact_er_visits', 'region_id', count(*), count(region),
        count(*) FILTER (region IN (SELECT region_name FROM load_dim_region)) FROM ingest_er_visits
    UNION ALL
    SELECT 'fact_er_visits', 'visit_date_id', count(*), count(visit_date),
        count(*) FILTER (visit_date IN (SELECT full_date FROM load_dim_date)) FROM ingest_er_visits
    UNION ALL
    SELECT 'fact_provincial_wait_times', 'procedure_id', count(*), count(indicator),
        count(*) FILTER (indicator IN (SELECT procedure_name FROM load_dim_procedure)) FROM ingest_wait_times
    UNION ALL
    SELECT 'fact_provincial_wait_times', 'region_id', count(*), count(province),
        count(*) FILTER (province IN (SELECT province FROM load_dim_region)) FROM ingest_wait_times
)
SELECT
    fact_table, key_column, candidate_rows,
    candidate_rows - matched AS unmatched_rows,
    candidate_rows - filled AS null_rows,
    matched = candidate_rows AS passed
FROM counted
