-- uses: complete_admissions, complete_visits
WITH labels AS (
    SELECT 'readmission' AS model, feature, category
    FROM (
        UNPIVOT complete_admissions
        ON age_group, gender, blood_type, medical_condition, admission_type, insurance_provider, test_results, medication
        INTO NAME feature VALUE category
    )
    UNION ALL
    SELECT 'er_wait', feature, category
    FROM (UNPIVOT complete_visits ON urgency_level, time_of_day, day_of_week, season INTO NAME feature VALUE category)
)
SELECT
    model, feature, category,
    row_number() OVER (PARTITION BY model, feature ORDER BY category) - 1 AS code,
    count(*) AS row_count
FROM labels
GROUP BY model, feature, category
