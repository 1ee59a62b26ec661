-- uses: parsed_admissions
SELECT
    count(*) AS rows_in,
    count(*) - count(date_of_admission) AS null_admission_dates,
    count(*) - count(discharge_date) AS null_discharge_dates,
    count(*) FILTER (dropped_for = 'stay') AS dropped_negative_stay,
    count(*) FILTER (dropped_for = 'billing') AS dropped_negative_billing,
    min(billing_amount) FILTER (dropped_for = 'billing') AS min_dropped_billing,
    count(*) FILTER (dropped_for IS NULL) AS rows_out,
    min(date_of_admission) FILTER (dropped_for IS NULL) AS first_admission,
    max(date_of_admission) FILTER (dropped_for IS NULL) AS last_admission,
    avg(billing_amount) FILTER (dropped_for IS NULL) AS avg_billing,
    avg(length_of_stay_days) FILTER (dropped_for IS NULL) AS avg_stay_days
FROM parsed_admissions
