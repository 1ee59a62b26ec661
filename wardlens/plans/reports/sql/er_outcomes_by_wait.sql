-- uses: accepted_visits
SELECT
    urgency_level, wait_time_category,
    count(*) AS visits,
    count(*) FILTER (patient_outcome = 'Admitted') AS admitted,
    count(*) FILTER (patient_outcome = 'Discharged') AS discharged,
    count(*) FILTER (patient_outcome = 'Left Without Being Seen') AS left_unseen,
    visits - admitted - discharged - left_unseen AS other_outcomes,
    100 * left_unseen / visits AS pct_left_unseen,
    count(patient_satisfaction) AS rated_visits,
    avg(patient_satisfaction) AS avg_satisfaction
FROM accepted_visits
GROUP BY urgency_level, wait_time_category
