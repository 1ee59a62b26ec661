-- In hundredths, quartiles and fences are exact binary fractions.
-- uses: ingest_admissions
WITH placed AS (
    SELECT
        admission_type,
        CAST(100 * billing_amount AS BIGINT) AS x,
        quantile_cont(x, 0.25) OVER (PARTITION BY admission_type) AS low,
        quantile_cont(x, 0.75) OVER (PARTITION BY admission_type) AS high,
        x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM ingest_admissions
    WHERE admission_type IS NOT NULL AND billing_amount IS NOT NULL
)
SELECT
    admission_type,
    count(*) AS value_count,
    low / 100 AS q1,
    median(x) / 100 AS median,
    high / 100 AS q3,
    least(min(x) FILTER (inside), low) / 100 AS lower_whisker,
    greatest(max(x) FILTER (inside), high) / 100 AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM placed
GROUP BY admission_type, low, high
