-- uses: ingest_admissions, readmission_labels
WITH earlier AS (
    SELECT
        own.admission_id,
        count(other.admission_id) AS stays,
        coalesce(sum(other.length_of_stay_days), 0)::BIGINT AS days,
        count(DISTINCT other.medical_condition) AS conditions,
        min(own.date_of_admission - other.discharge_date)::INTEGER AS since
    FROM ingest_admissions own
    LEFT JOIN ingest_admissions other
      ON other.name = own.name
     AND other.date_of_admission < own.date_of_admission
     AND other.discharge_date <= own.date_of_admission
    WHERE own.name IS NOT NULL AND own.date_of_admission IS NOT NULL
    GROUP BY ALL
), returned AS (
    SELECT own.admission_id, count(*) FILTER (other.readmitted_30d = 1) AS times
    FROM ingest_admissions own
    LEFT JOIN readmission_labels other ON other.name = own.name AND other.next_admission_date < own.date_of_admission
    WHERE own.name IS NOT NULL AND own.date_of_admission IS NOT NULL
    GROUP BY ALL
)
SELECT
    admission_id, stays AS prior_admissions, days AS prior_stay_days, conditions AS prior_conditions,
    since AS days_since_last_discharge, times AS prior_readmissions
FROM ingest_admissions
LEFT JOIN earlier USING (admission_id)
LEFT JOIN returned USING (admission_id)
