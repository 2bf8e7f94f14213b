SELECT f.file_name, f.folder_id,
       CASE WHEN bool_or(l.file_name = f.file_name AND trashed
                         AND list_contains(parents, f.folder_id)) THEN 'trashed'
            WHEN bool_or(NOT trashed AND list_contains(parents, f.folder_id)) THEN 'misnamed'
            WHEN bool_or(l.file_name = f.file_name AND NOT trashed) THEN 'elsewhere'
            ELSE 'not_delivered' END AS cause
FROM listed_files f LEFT JOIN source_listing l
    ON replace(lower(l.file_name), ' ', '') = replace(lower(f.file_name), ' ', '')
WHERE f.file_id IS NULL GROUP BY f.file_name, f.folder_id
