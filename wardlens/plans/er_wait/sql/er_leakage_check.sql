-- uses: er_wait_features
SELECT feature, rows_used, nullif(correlation, 'NaN') AS correlation
FROM (
    SELECT count(*) AS rows_used, corr(COLUMNS(* EXCLUDE (source_row, total_wait_time_min)), total_wait_time_min) AS '\0'
    FROM er_wait_features
) UNPIVOT INCLUDE NULLS (correlation FOR feature IN (COLUMNS(* EXCLUDE (rows_used))))
