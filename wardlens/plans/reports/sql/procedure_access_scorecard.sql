-- uses: accepted_wait_figures
WITH grid AS (
    SELECT
        indicator AS procedure_name, province, data_year,
        max(indicator_result) FILTER (metric = '50th Percentile') AS p50_wait_days,
        max(indicator_result) FILTER (metric = '90th Percentile') AS p90_wait_days,
        max(indicator_result) FILTER (metric = 'Volume') AS volume,
        max(indicator_result) FILTER (metric = '% Meeting Benchmark') AS pct_meeting_benchmark
    FROM accepted_wait_figures
    WHERE metric IN ('50th Percentile', '90th Percentile', 'Volume', '% Meeting Benchmark')
    GROUP BY ALL
)
SELECT
    own.*,
    country.p50_wait_days AS national_p50_wait_days,
    own.p50_wait_days - country.p50_wait_days AS days_over_national,
    CASE WHEN own.p50_wait_days IS NOT NULL THEN
        rank() OVER (PARTITION BY own.procedure_name, own.data_year ORDER BY own.p50_wait_days NULLS LAST)::INTEGER
    END AS wait_rank
FROM grid own
LEFT JOIN grid country
  ON country.province = 'Canada' AND country.procedure_name = own.procedure_name AND country.data_year = own.data_year
WHERE own.province != 'Canada'
