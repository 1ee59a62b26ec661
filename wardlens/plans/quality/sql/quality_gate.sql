-- uses: broken_checks
WITH failed AS (SELECT DISTINCT dataset, column_name || ':' || check_kind AS name FROM broken_checks)
SELECT
    dataset,
    total_checks,
    total_checks - count(name) AS passed_checks,
    coalesce(string_agg(name, ',' ORDER BY name), '') AS failed_checks,
    IF(count(name) = 0, 'PASS', 'FAIL') AS status,
    NOT EXISTS (SELECT * FROM failed) AS safe_to_load
FROM (VALUES ('admissions', 21), ('er_visits', 19), ('wait_times', 10)) AS suites(dataset, total_checks)
LEFT JOIN failed USING (dataset)
GROUP BY dataset, total_checks
