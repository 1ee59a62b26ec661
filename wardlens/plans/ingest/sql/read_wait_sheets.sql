-- uses: landed_records
SELECT
    line_id,
    file_name,
    field['reporting_level'] AS reporting_level,
    field['province'] AS province,
    field['region'] AS region,
    field['indicator'] AS indicator,
    field['metric'] AS metric,
    field['data_year'] AS data_year,
    field['unit_of_measurement'] AS unit_of_measurement,
    field['indicator_result'] AS indicator_result
FROM landed_records
WHERE feed = 'wait_times'
