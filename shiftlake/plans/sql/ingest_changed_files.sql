SELECT file_name, folder_id, status,
       CASE WHEN status = 'uploaded' THEN landed_key END AS landed_key,
       CASE WHEN status = 'uploaded' THEN strlen(csv_text) END AS landed_bytes,
       CASE WHEN status = 'uploaded' THEN modified_time ELSE previous_time END AS saved_time
FROM ingested
