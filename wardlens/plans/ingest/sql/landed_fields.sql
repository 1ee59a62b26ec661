-- The fields of every landed line, null if it is malformed. The header is line 0 of its file.
SELECT
    feed, file_name, line_id,
    row_number() OVER (PARTITION BY feed, file_name ORDER BY line_id) - IF(feed = 'wait_times', 2, 1) AS line,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(IF(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''))
    END AS fields
FROM landing_lines
WHERE feed IN ('admissions', 'er_visits', 'wait_times')
