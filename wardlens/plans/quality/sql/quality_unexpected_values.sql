-- uses: broken_checks
SELECT dataset, column_name, label AS unexpected_value, count(*) AS row_count, min(source_row) AS first_source_row
FROM broken_checks
WHERE label IS NOT NULL
GROUP BY ALL
