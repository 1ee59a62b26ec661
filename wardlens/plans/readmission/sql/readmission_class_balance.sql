-- uses: readmission_labels
SELECT
    count(*) AS total_admissions,
    count(*) FILTER (readmitted_30d = 1) AS readmitted,
    count(*) FILTER (readmitted_30d = 0) AS not_readmitted,
    100 * avg(readmitted_30d) AS pct_readmitted,
    not_readmitted / nullif(readmitted, 0) AS positive_weight
FROM readmission_labels
