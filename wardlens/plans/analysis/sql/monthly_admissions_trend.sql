-- uses: ingest_admissions
SELECT
    strftime(date_of_admission, '%Y-%m') AS admission_month,
    count(*) AS admissions,
    row_number() OVER (ORDER BY admissions DESC, admission_month) = 1 AS is_peak,
    row_number() OVER (ORDER BY admissions, admission_month) = 1 AS is_lowest
FROM ingest_admissions
WHERE date_of_admission IS NOT NULL
GROUP BY admission_month
