WITH listed AS (
    SELECT p.*, raw_prefix, c.modified_time AS saved_time
    FROM listing_polls p JOIN expected_files USING (file_name)
    LEFT JOIN ingest_control c USING (file_name)
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY file_name, polled_at)),
uploads AS (
    SELECT file_name, polled_at, file_id, modified_time,
           raw_prefix || 'load_date=' || strftime(make_timestamp(epoch_us(polled_at)), '%Y-%m-%d')
               || '/' || file_name AS landed_key
    FROM listed
    QUALIFY modified_time IS DISTINCT FROM
        coalesce(lag(modified_time) OVER (PARTITION BY file_name ORDER BY polled_at), saved_time))
SELECT *, polled_at < max(polled_at) OVER (PARTITION BY landed_key) AS overwritten FROM uploads
