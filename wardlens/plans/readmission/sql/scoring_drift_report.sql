-- uses: complete_admissions
WITH profiles AS (
    SELECT NULL AS request_month, * EXCLUDE (billing_amount), billing_amount::DOUBLE AS billing_amount
    FROM complete_admissions
    UNION ALL BY NAME
    SELECT DISTINCT
        strftime(requested_at, '%Y-%m') AS request_month, *,
        CASE WHEN age >= 75 THEN '75+' WHEN age >= 55 THEN '55-74' WHEN age >= 35 THEN '35-54'
             WHEN age >= 18 THEN '18-34' WHEN age >= 0 THEN '0-17' ELSE 'Unknown' END AS age_group
    FROM scoring_requests
), numbers AS (
    SELECT
        request_month,
        unnest(['age', 'length_of_stay_days', 'billing_amount']) AS feature,
        unnest([age::DOUBLE, length_of_stay_days, billing_amount]) AS number
    FROM profiles
), deciles AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(number ORDER BY number) AS ordered FROM numbers WHERE request_month IS NULL GROUP BY ALL)
), counts AS (
    SELECT request_month, feature, bucket, count(*) AS size
    FROM (
        SELECT
            request_month, feature,
            IF(isfinite(number), len([e FOR e IN edges IF e < number])::VARCHAR, NULL) AS bucket
        FROM numbers JOIN deciles USING (feature)
        UNION ALL
        SELECT
            request_month,
            unnest(['age_group', 'gender', 'blood_type', 'medical_condition', 'admission_type', 'insurance_provider',
                    'test_results', 'medication']),
            unnest([age_group, gender, blood_type, medical_condition, admission_type, insurance_provider,
                    test_results, medication])
        FROM profiles
    )
    GROUP BY ALL
), trained AS (
    SELECT feature, bucket, size / sum(size) OVER (PARTITION BY feature) AS share
    FROM counts
    WHERE request_month IS NULL
), months AS (
    SELECT request_month, feature, sum(size)::BIGINT AS requests
    FROM counts SEMI JOIN trained USING (feature)
    WHERE request_month IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT request_month, feature, bucket, sum(size) AS size, sum(share) AS share
    FROM (
        SELECT request_month, feature, bucket, 0 AS size, share FROM months JOIN trained USING (feature)
        UNION ALL
        SELECT request_month, counts.feature, trained.bucket, size, 0
        FROM counts LEFT JOIN trained ON trained.feature = counts.feature AND trained.bucket = counts.bucket
    )
    GROUP BY ALL
)
SELECT
    request_month, feature, requests,
    sum(IF(bucket IS NULL, size, 0))::BIGINT AS unmatched_requests,
    sum((r - t) * ln(r / t)) AS stability_index
FROM (
    SELECT *, greatest(size / requests, 0.0001) AS r, greatest(share, 0.0001) AS t
    FROM sides JOIN months USING (request_month, feature)
)
GROUP BY ALL
