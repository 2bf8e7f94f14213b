WITH folders AS (
    SELECT folder_id, bool_or(status = 'failed') AS failed,
           list(landed_key ORDER BY file_order, file_name) FILTER (status = 'uploaded') AS uploaded,
           list(file_name ORDER BY file_order, file_name) FILTER (status = 'skipped') AS skipped,
           list(file_name ORDER BY file_order, file_name) FILTER (status = 'missing') AS missing
    FROM ingested GROUP BY folder_id)
SELECT folder_id, CASE WHEN failed THEN 'failed' ELSE 'success' END AS status,
       CASE WHEN failed THEN 500 ELSE 200 END AS status_code,
       CASE WHEN NOT failed THEN coalesce(uploaded, []) END AS uploaded_files,
       CASE WHEN NOT failed THEN coalesce(skipped, []) END AS skipped_files,
       CASE WHEN NOT failed THEN coalesce(missing, []) END AS missing_files,
       uploaded IS NOT NULL AS refresh_triggered
FROM folders
