-- uses: ingest_admissions
WITH extremes AS (
    SELECT min(billing_amount) AS lowest, max(billing_amount) AS highest, IF(lowest = highest, 0.5, 0) AS padding
    FROM ingest_admissions
    HAVING count(billing_amount) > 0
), bins AS (
    SELECT
        bin_number,
        (highest - lowest + 2 * padding) * 0.02 AS width,
        lowest - padding + (bin_number - 1) * width AS lower_edge,
        lower_edge + width AS upper_edge
    FROM (SELECT *, CAST(unnest(range(1, 51)) AS INTEGER) AS bin_number FROM extremes)
)
SELECT bin_number, lower_edge, upper_edge, count(billing_amount) AS admissions
FROM bins
LEFT JOIN ingest_admissions ON billing_amount >= lower_edge AND billing_amount < upper_edge + IF(bin_number = 50, 1, 0)
GROUP BY ALL
