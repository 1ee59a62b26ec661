-- The ROC area comes from the rank sum of the positives, tied rows sharing their mean rank.
-- uses: complete_admissions
WITH ranked AS (
    SELECT
        score_name,
        readmitted_30d = 1 AS positive,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(readmitted_30d) OVER (PARTITION BY score_name ORDER BY score DESC) AS precision_here
    FROM (UNPIVOT complete_admissions ON age, length_of_stay_days, billing_amount INTO NAME score_name VALUE score)
    WINDOW rising AS (PARTITION BY score_name ORDER BY score)
)
SELECT
    score_name,
    count(*) FILTER (positive) AS positives,
    count(*) FILTER (NOT positive) AS negatives,
    (avg(mean_rank) FILTER (positive) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
    avg(precision_here) FILTER (positive) AS average_precision
FROM unnest(['age', 'length_of_stay_days', 'billing_amount']) AS scores(score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
