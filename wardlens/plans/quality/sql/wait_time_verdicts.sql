-- One row per clean figure and check: whether it is broken, and the value tested.
-- uses: ingest_wait_times
SELECT source_row, verdicts.* REPLACE (broken AND source_row IS NOT NULL AS broken)
FROM (
    SELECT *, row_number() OVER (PARTITION BY wait_time_id ORDER BY source_row) AS occurrence FROM ingest_wait_times
    UNION ALL BY NAME
    SELECT NULL AS source_row  -- keeps the checks listed when there are no rows
), LATERAL (VALUES
    ('wait_time_id', 'not_null', wait_time_id IS NULL, NULL, NULL),
    ('province', 'not_null', province IS NULL, NULL, NULL),
    ('indicator', 'not_null', indicator IS NULL, NULL, NULL),
    ('metric', 'not_null', metric IS NULL, NULL, NULL),
    ('data_year', 'not_null', data_year IS NULL, NULL, NULL),
    ('metric', 'in_set',
        coalesce(metric, '') NOT IN ('50th Percentile', '90th Percentile', 'Volume', '% Meeting Benchmark'),
        NULL, metric),
    ('data_year', 'min', data_year < 2008, data_year, NULL),
    ('data_year', 'max', data_year > 2024, data_year, NULL),
    ('indicator_result', 'min', indicator_result < 0, indicator_result, NULL),
    ('wait_time_id', 'unique', occurrence > 1, NULL, NULL)
) AS verdicts(column_name, check_kind, broken, number, label)
