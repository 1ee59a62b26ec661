-- The clean figures that the fact holds.
-- uses: valid_wait_figures
SELECT DISTINCT ON (indicator, province, data_year, metric) * FROM valid_wait_figures ORDER BY preference, source_row
