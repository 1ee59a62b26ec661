-- Each complete admission's label, with the size and the readmissions of its peer group.
-- uses: complete_admissions
SELECT readmitted_30d = 1 AS positive, count(*) OVER peers AS members, sum(readmitted_30d) OVER peers AS readmitted
FROM complete_admissions
WINDOW peers AS (PARTITION BY age_group, medical_condition, admission_type)
