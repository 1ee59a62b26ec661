-- Every check that a clean row breaks.
-- uses: admission_verdicts, er_visit_verdicts, wait_time_verdicts
SELECT 'admissions' AS dataset, * FROM admission_verdicts WHERE broken
UNION ALL SELECT 'er_visits', * FROM er_visit_verdicts WHERE broken
UNION ALL SELECT 'wait_times', * FROM wait_time_verdicts WHERE broken
