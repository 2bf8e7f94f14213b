WITH file_columns AS (
    SELECT DISTINCT file_name, raw_prefix, unnest(header) AS column_name
    FROM csv_headers WHERE accepted),
cells AS (
    SELECT c.*, nullif(trim(fields[list_position(header, column_name)], ' '), '') AS cell
    FROM file_columns c LEFT JOIN good_records USING (file_name))
SELECT raw_prefix, column_name,
       CASE WHEN column_name IN ('provnum', 'cms certification number (ccn)') THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(DISTINCT file_name) AS files, count(cell) AS filled
FROM cells GROUP BY raw_prefix, column_name
