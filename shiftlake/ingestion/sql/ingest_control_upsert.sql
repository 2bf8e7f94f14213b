SELECT file_name, coalesce(l.modified_time, c.modified_time) AS modified_time,
       CASE WHEN c.modified_time IS NULL THEN 'inserted'
            WHEN c.modified_time <> l.modified_time THEN 'updated' ELSE 'kept' END AS outcome
FROM ingest_control c
FULL JOIN (SELECT * FROM listed_files WHERE file_id IS NOT NULL) l USING (file_name)
