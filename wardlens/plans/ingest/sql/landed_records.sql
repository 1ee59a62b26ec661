-- The readable lines of accepted files, each as a map from column name to text.
-- uses: landed_fields, landed_files
SELECT
    feed, file_name, line_id,
    map(map_keys(places), list_transform(map_values(places), lambda place: fields[place])) AS field
FROM landed_fields
JOIN landed_files USING (feed, file_name)
WHERE line > 0 AND missing_columns = '' AND len(fields) = width
