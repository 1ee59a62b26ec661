-- uses: national_medians
WITH points AS (
    SELECT procedure_name, CAST(data_year AS HUGEINT) AS x, CAST(100 * p50_wait_days AS HUGEINT) AS y
    FROM national_medians
    WHERE data_year != 2020
)
SELECT
    procedure_name,
    IF(x < 2020, 'pre', 'post') AS period,
    count(*) AS points,
    min(x) AS first_year,
    max(x) AS last_year,
    CASE WHEN first_year < last_year THEN regr_slope(y, x) / 100 END AS slope_days_per_year,
    CASE WHEN first_year < last_year THEN IF(count(*) * sum(x * y) > sum(x) * sum(y), 'increasing', 'decreasing') END
        AS direction
FROM points
GROUP BY procedure_name, period
