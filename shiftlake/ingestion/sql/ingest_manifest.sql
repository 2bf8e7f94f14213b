SELECT file_name, folder_id, file_id, modified_time, previous_time, status,
       bool_or(status = 'uploaded') OVER (PARTITION BY folder_id) AS refresh_due
FROM manifest
