WITH latest AS (
    SELECT * FROM listing_polls WHERE file_name IN (SELECT file_name FROM expected_files)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY polled_at DESC, list_pos DESC) = 1)
SELECT file_name, coalesce(l.modified_time, c.modified_time) AS modified_time, file_id, polled_at,
       coalesce(l.modified_time, c.modified_time) IS DISTINCT FROM c.modified_time AS changed
FROM latest l FULL JOIN ingest_control c USING (file_name)
