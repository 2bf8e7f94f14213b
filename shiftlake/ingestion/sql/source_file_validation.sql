SELECT f.file_name, f.raw_prefix,
       CASE WHEN s.file_id IS NULL THEN 'absent' WHEN h.header IS NULL THEN 'empty'
            WHEN accepted THEN 'accepted' ELSE 'no_key' END AS verdict,
       CASE WHEN accepted THEN count(*) FILTER (len(r.fields) = len(header)) END AS good_records,
       CASE WHEN accepted THEN count(*) FILTER (len(r.fields) <> len(header)) END AS bad_records
FROM listed_files f
LEFT JOIN source_files s ON s.file_id = f.file_id
LEFT JOIN csv_headers h ON h.file_name = f.file_name
LEFT JOIN csv_records r ON r.file_name = f.file_name AND r.record_no > 1
GROUP BY f.file_name, f.raw_prefix, s.file_id, h.header, accepted
