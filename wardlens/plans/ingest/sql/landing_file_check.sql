-- uses: landed_fields, landed_files
SELECT
    feed, file_name, missing_columns,
    missing_columns = '' AS accepted,
    count(*) FILTER (line > 0) AS data_lines,
    count(*) FILTER (line > 0 AND missing_columns = '' AND len(fields) = width) AS rows_read,
    CASE WHEN accepted THEN data_lines - rows_read END AS malformed_lines
FROM landed_fields
JOIN landed_files USING (feed, file_name)
GROUP BY feed, file_name, missing_columns
