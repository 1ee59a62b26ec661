-- With x = sqrt(d) tan(a), Student's density is proportional to cos(a)^(d - 1). The tail is integrated
-- in that form by Simpson's rule.
-- uses: ingest_er_visits
WITH samples AS (
    SELECT
        count(urban) AS urban_n,
        count(rural) AS rural_n,
        avg(urban) AS urban_mean,
        avg(rural) AS rural_mean,
        var_samp(urban) / urban_n AS u,
        var_samp(rural) / rural_n AS r
    FROM (
        SELECT IF(region = 'Urban', total_wait_time_min, NULL) AS urban, IF(region = 'Rural', total_wait_time_min, NULL) AS rural
        FROM ingest_er_visits
    )
), tested AS (
    SELECT
        * EXCLUDE (u, r),
        urban_mean - rural_mean AS mean_difference,
        mean_difference / nullif(sqrt(u + r), 0) AS t,
        pow(u + r, 2) / nullif(u * u / (urban_n - 1) + r * r / (rural_n - 1), 0) AS d,
        atan(abs(t) / sqrt(d)) AS start,
        least(pi() / 2 - start, 10 / sqrt(d)) / 100000 AS step
    FROM samples
), integrated AS (
    SELECT
        *,
        2 * exp(lgamma((d + 1) / 2) - lgamma(d / 2)) / sqrt(pi()) * step / 3 * list_sum(list_transform(
            range(100001), lambda i: IF(i IN (0, 100000), 1, 2 + 2 * (i & 1)) * pow(abs(cos(start + i * step)), d - 1)
        )) AS tail
    FROM tested
)
SELECT
    urban_n, rural_n, urban_mean, rural_mean, mean_difference,
    t AS t_statistic,
    d AS degrees_of_freedom,
    IF(tail < 1e-100, 0, tail) AS p_value,
    tail < 0.05 AS reject_null
FROM integrated
