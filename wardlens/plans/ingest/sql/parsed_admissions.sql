-- Every raw admission tidied and typed, before any is dropped.
WITH tidied AS (
    SELECT
        source_row, received_at, age, doctor, hospital, room_number,
        nullif(array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(
                    COLUMNS('^(name|gender|blood_type|medical_condition|insurance_provider|admission_type|medication|test_results)$'),
                    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                '\pL+|\PL+'),
            lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS '\1',
        TRY_CAST(regexp_extract(
            COLUMNS('^(date_of_admission|discharge_date)$'),
            '^[\pZ\t-\r\x85]*(\d{4}-\d\d-\d\d)[\pZ\t-\r\x85]*$', 1) AS DATE) AS '\1',
        TRY_CAST(CAST(billing_amount AS VARCHAR) AS DECIMAL(32, 22)) * 100 AS cents
    FROM admissions_raw
), typed AS (
    SELECT
        * EXCLUDE (cents) REPLACE (
            replace(blood_type, 'Ab', 'AB') AS blood_type,
            CASE WHEN year(date_of_admission) > 0 THEN date_of_admission END AS date_of_admission,
            CASE WHEN year(discharge_date) > 0 THEN discharge_date END AS discharge_date),
        TRY_CAST(
            CASE WHEN abs(cents) % 2 = 0.5 THEN trunc(cents) ELSE round(cents) END * 0.01 AS DECIMAL(10, 2)
        ) AS billing_amount
    FROM tidied
)
SELECT
    *,
    CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay_days,
    CASE
        WHEN age IS NULL OR age < 0 THEN 'Unknown'
        WHEN age < 18 THEN '0-17'
        WHEN age < 35 THEN '18-34'
        WHEN age < 55 THEN '35-54'
        WHEN age < 75 THEN '55-74'
        ELSE '75+'
    END AS age_group,
    CASE WHEN length_of_stay_days < 0 THEN 'stay' WHEN billing_amount < 0 THEN 'billing' END AS dropped_for
FROM typed
