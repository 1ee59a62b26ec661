-- uses: ingest_admissions, ingest_er_visits
WITH seen AS (
    SELECT hospital AS hospital_name, 'admissions' AS source FROM ingest_admissions
    UNION SELECT hospital_name, 'er' FROM ingest_er_visits
), named AS (
    SELECT hospital_name, IF(count(*) = 2, 'both', min(source)) AS source
    FROM seen
    WHERE hospital_name IS NOT NULL
    GROUP BY hospital_name
), first_visits AS (
    SELECT DISTINCT ON (hospital_name) * FROM ingest_er_visits ORDER BY hospital_name, source_row
)
SELECT
    row_number() OVER (ORDER BY hospital_name) AS hospital_id,
    hospital_name,
    region,
    CASE WHEN facility_beds >= 0 THEN facility_beds END AS facility_beds,
    source
FROM named
LEFT JOIN first_visits USING (hospital_name)
