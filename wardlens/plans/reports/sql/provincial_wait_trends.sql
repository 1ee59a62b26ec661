-- uses: accepted_wait_figures
SELECT
    province,
    indicator AS procedure_name,
    data_year,
    indicator_result AS p50_wait_days,
    lag(indicator_result) OVER (PARTITION BY province, indicator ORDER BY data_year) AS prior_year_p50_wait_days,
    p50_wait_days - prior_year_p50_wait_days AS yoy_change_days,
    sign(yoy_change_days) * 0.1 * (
        CAST(200000 * abs(yoy_change_days) + 100 * prior_year_p50_wait_days AS BIGINT)
        // nullif(CAST(200 * prior_year_p50_wait_days AS BIGINT), 0)
    ) AS yoy_pct_change,
    CASE
        WHEN abs(yoy_change_days) <= 30 THEN 'Stable'
        WHEN yoy_change_days > 0 THEN 'Significant Increase'
        WHEN yoy_change_days < 0 THEN 'Significant Decrease'
        ELSE 'Baseline Year'
    END AS trend_flag
FROM accepted_wait_figures
WHERE indicator IN ('Hip Replacement', 'Knee Replacement') AND metric = '50th Percentile' AND province != 'Canada'
