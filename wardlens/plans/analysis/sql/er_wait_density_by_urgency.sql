-- uses: ingest_er_visits
WITH waits AS (
    SELECT urgency_level, total_wait_time_min AS minutes
    FROM ingest_er_visits
    WHERE urgency_level IN ('Critical', 'High', 'Medium', 'Low') AND total_wait_time_min IS NOT NULL
), levels AS (
    SELECT
        urgency_level, min(minutes) AS lowest, max(minutes) AS highest,
        stddev_samp(minutes) * pow(count(*), -0.2) AS bandwidth
    FROM waits
    GROUP BY urgency_level
    HAVING lowest < highest
), grid AS (
    SELECT *, lowest - 2 * bandwidth + grid_point * (highest - lowest + 4 * bandwidth) / 99 AS wait_min
    FROM (SELECT *, unnest(range(100)) AS grid_point FROM levels)
), smoothed AS (
    SELECT
        urgency_level, grid_point, bandwidth, wait_min,
        avg(exp(-0.5 * pow((wait_min - minutes) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid
    JOIN waits USING (urgency_level)
    GROUP BY ALL
)
SELECT * REPLACE (IF(density < 1e-12, 0, density) AS density) FROM smoothed
