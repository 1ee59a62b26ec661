-- uses: hip_wait_pivot
SELECT
    province, wait_2008, wait_2024,
    wait_2024 - wait_2008 AS change_days,
    100 * change_days / nullif(wait_2008, 0) AS pct_change
FROM hip_wait_pivot
WHERE wait_2008 IS NOT NULL AND wait_2024 IS NOT NULL
