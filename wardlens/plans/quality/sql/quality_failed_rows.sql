-- uses: broken_checks
SELECT dataset, source_row, string_agg(name, ',' ORDER BY name) AS failed_checks, count(*) AS failed_count
FROM (SELECT *, column_name || ':' || check_kind AS name FROM broken_checks)
GROUP BY ALL
