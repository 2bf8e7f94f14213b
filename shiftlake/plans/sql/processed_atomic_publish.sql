SELECT 1 AS release_no, * FROM refresh_summary
