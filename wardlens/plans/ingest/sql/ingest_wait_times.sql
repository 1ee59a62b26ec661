WITH stripped AS (
    SELECT
        source_row,
        nullif(regexp_replace(
            COLUMNS('^(reporting_level|province|region|indicator|metric|data_year|unit_of_measurement|indicator_result)$'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS '\1'
    FROM wait_times_raw
), titled AS (
    SELECT
        source_row, metric, data_year, unit_of_measurement, indicator_result,
        array_to_string(list_transform(
            regexp_extract_all(COLUMNS('^(reporting_level|province|region|indicator)$'), '\pL+|\PL+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS '\1'
    FROM stripped
    WHERE regexp_full_match(data_year, '[0-9]{4}')
)
SELECT
    row_number() OVER (ORDER BY source_row) AS wait_time_id,
    source_row,
    reporting_level,
    province,
    coalesce(region, 'Provincial') AS region,
    coalesce(MAP {'Cabg': 'CABG', 'Ct Scan': 'CT Scan', 'Mri Scan': 'MRI Scan'}[indicator], indicator) AS indicator,
    coalesce(list_filter(
        ['50th Percentile', '90th Percentile', 'Volume', '% Meeting Benchmark'],
        lambda known: lower(known) = lower(metric))[1], metric) AS metric,
    CAST(data_year AS INTEGER) AS data_year,
    CASE lower(unit_of_measurement)
        WHEN 'days' THEN 'Days'
        WHEN 'number of cases' THEN 'Number of cases'
        WHEN 'percent' THEN 'Percent'
        WHEN '%' THEN 'Percent'
        ELSE unit_of_measurement
    END AS unit_of_measurement,
    CASE WHEN regexp_full_match(indicator_result, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(indicator_result AS DECIMAL(10, 2))
    END AS indicator_result
FROM titled
