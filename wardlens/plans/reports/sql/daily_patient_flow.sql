-- uses: load_dim_date, accepted_admissions, accepted_visits
SELECT
    full_date,
    is_weekend,
    (SELECT count(*) FROM accepted_admissions WHERE date_of_admission = full_date) AS admissions,
    (SELECT count(*) FROM accepted_admissions WHERE discharge_date = full_date) AS discharges,
    (SELECT count(*) FROM accepted_admissions WHERE date_of_admission <= full_date AND full_date < discharge_date)
        AS occupied_beds,
    (SELECT count(*) FROM accepted_visits WHERE visit_date = full_date) AS er_visits
FROM load_dim_date
