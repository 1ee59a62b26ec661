-- uses: admission_verdicts
SELECT
    column_name,
    check_kind,
    count(*) FILTER (broken) AS bad_rows,
    bad_rows = 0 AS passed,
    CAST(IF(check_kind = 'min', min(number) FILTER (broken), max(number) FILTER (broken)) AS DECIMAL(12, 2))
        AS extreme_found
FROM admission_verdicts
GROUP BY column_name, check_kind
