-- uses: load_dim_date, load_dim_patient, load_dim_hospital, load_dim_condition, load_dim_region, load_dim_procedure
-- uses: load_fact_admissions, load_fact_er_visits, load_fact_wait_times
SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM load_dim_date)),
    ('dim_patient', (SELECT count(*) FROM load_dim_patient)),
    ('dim_hospital', (SELECT count(*) FROM load_dim_hospital)),
    ('dim_condition', (SELECT count(*) FROM load_dim_condition)),
    ('dim_region', (SELECT count(*) FROM load_dim_region)),
    ('dim_procedure', (SELECT count(*) FROM load_dim_procedure)),
    ('fact_admissions', (SELECT count(*) FROM load_fact_admissions)),
    ('fact_er_visits', (SELECT count(*) FROM load_fact_er_visits)),
    ('fact_provincial_wait_times', (SELECT count(*) FROM load_fact_wait_times))
) AS counts(table_name, row_count)
