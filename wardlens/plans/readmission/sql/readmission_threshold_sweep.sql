-- uses: peer_group_scores
WITH rated AS (
    SELECT
        *,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM unnest([0.03, 0.05, 0.08, 0.10, 0.15]) AS tried(threshold), LATERAL (
        SELECT
            count(*) FILTER (flagged AND positive) AS tp,
            count(*) FILTER (flagged AND NOT positive) AS fp,
            count(*) FILTER (NOT flagged AND NOT positive) AS tn,
            count(*) FILTER (NOT flagged AND positive) AS fn
        FROM (SELECT positive, readmitted >= threshold * members AS flagged FROM peer_group_scores)
    )
)
SELECT *, f1 > 0 AND row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM rated
