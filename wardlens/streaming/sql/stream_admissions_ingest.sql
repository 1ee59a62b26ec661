-- uses: parsed_admissions, admission_verdicts
SELECT
    CAST(received_at AS DATE) AS received_date,
    count(*) AS rows_in,
    count(dropped_for) AS rows_dropped,
    rows_in - rows_dropped AS rows_out,
    count(*) FILTER (source_row IN (SELECT source_row FROM admission_verdicts WHERE broken)) AS rows_failing,
    coalesce(sum(billing_amount) FILTER (dropped_for IS NULL), 0) AS total_billing
FROM parsed_admissions
GROUP BY received_date
