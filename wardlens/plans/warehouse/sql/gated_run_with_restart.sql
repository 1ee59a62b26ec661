-- uses: ingest_admissions, ingest_er_visits, ingest_wait_times, quality_gate, warehouse_full_refresh
WITH totals AS (
    SELECT
        CAST(sum(total_checks - passed_checks) AS BIGINT) AS failures,
        (SELECT CAST(sum(row_count) AS BIGINT) FROM warehouse_full_refresh) AS loaded
    FROM quality_gate
), stages(stage, statuses, row_count) AS (
    SELECT 'ingest_admissions', ['done', 'reused'], count(*) FROM ingest_admissions
    UNION ALL SELECT 'ingest_er_visits', ['done', 'reused'], count(*) FROM ingest_er_visits
    UNION ALL SELECT 'ingest_wait_times', ['done', 'reused'], count(*) FROM ingest_wait_times
    UNION ALL SELECT 'quality_gate', IF(failures = 0, ['done', 'reused'], ['failed', 'overridden']), failures FROM totals
    UNION ALL SELECT 'warehouse_full_refresh', IF(failures = 0, ['done', 'reused'], ['skipped', 'done']), loaded FROM totals
)
SELECT attempt, stage, status, IF(status = 'skipped', 0, row_count) AS row_count
FROM (SELECT unnest([1, 2]) AS attempt, unnest(statuses) AS status, stage, row_count FROM stages)
