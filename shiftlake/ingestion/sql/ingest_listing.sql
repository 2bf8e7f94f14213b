WITH entries AS (
    SELECT DISTINCT * FROM (SELECT *, unnest(parents) AS folder_id FROM source_listing)
    WHERE NOT trashed AND folder_id IS NOT NULL)
SELECT folder_id, file_name, file_id, modified_time,
       count(*) OVER (PARTITION BY folder_id, file_name) AS name_records,
       count(*) OVER (PARTITION BY folder_id) AS folder_records
FROM entries QUALIFY list_pos = max(list_pos) OVER (PARTITION BY folder_id, file_name)
