-- uses: ingest_admissions, ingest_er_visits
SELECT
    CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id,
    full_date,
    year(full_date) AS year,
    quarter(full_date) AS quarter,
    month(full_date) AS month_num,
    monthname(full_date) AS month_name,
    day(full_date) AS day_of_month,
    isodow(full_date) - 1 AS day_of_week,
    dayname(full_date) AS day_name,
    isodow(full_date) > 5 AS is_weekend,
    isodow(full_date) <= 5 AS is_weekday
FROM (
    SELECT date_of_admission AS full_date FROM ingest_admissions
    UNION SELECT discharge_date FROM ingest_admissions
    UNION SELECT visit_date FROM ingest_er_visits
)
WHERE full_date IS NOT NULL
