WITH feeds(raw_prefix, key_header, declared) AS (VALUES
    ('raw/pbj/', 'provnum', ['workdate', 'mdscensus', 'hrs_rn', 'hrs_lpn', 'hrs_cna', 'hrs_rn_ctr',
                             'hrs_lpn_ctr', 'hrs_cna_ctr', 'hrs_admin', 'hrs_medaide']),
    ('raw/provider/', 'cms certification number (ccn)',
     ['provider name', 'provider address', 'provider city', 'provider state', 'ownership type',
      'number of certified beds', 'remarks']),
    ('raw/quality/', 'cms certification number (ccn)',
     ['measure code', 'measure description', 'resident type', 'adjusted score', 'observed score',
      'expected score', 'footnote', 'measure period'])),
history(raw_prefix, ccn, cells) AS (
    SELECT 'raw/pbj/', lpad(provnum, 6, '0'), to_json(raw_pbj) FROM raw_pbj
    UNION ALL SELECT 'raw/provider/', cms_certification_number_ccn, to_json(raw_provider)
    FROM raw_provider
    UNION ALL SELECT 'raw/quality/', NULL, to_json(raw_quality) FROM raw_quality),
records AS (
    SELECT raw_prefix, ccn,
           [c FOR c IN declared
            IF trim(json_extract_string(cells, replace(c, ' ', '_')), ' ') <> ''] AS filled
    FROM history JOIN feeds USING (raw_prefix)
    UNION ALL
    SELECT raw_prefix,
           CASE raw_prefix WHEN 'raw/pbj/' THEN lpad(fields[list_position(header, key_header)], 6, '0')
                ELSE fields[list_position(header, key_header)] END,
           [c FOR c IN header IF CASE
                WHEN list_contains(declared, c) AND c = 'mdscensus'
                THEN wholes[list_position(header, c)] IS NOT NULL
                WHEN list_contains(declared, c) AND (c LIKE 'hrs%' OR c LIKE '%score')
                THEN decimals[list_position(header, c)] IS NOT NULL
                ELSE trim(fields[list_position(header, c)], ' ') <> '' END]
    FROM good_records JOIN feeds USING (raw_prefix)
    WHERE file_name IN (SELECT file_name FROM ingested WHERE status = 'uploaded')),
joined AS (
    SELECT s.filled AS of_staffing, r.filled AS of_register
    FROM records s LEFT JOIN (FROM records WHERE raw_prefix = 'raw/provider/') r ON r.ccn = s.ccn
    WHERE s.raw_prefix = 'raw/pbj/'),
stored(raw_prefix, filled, copies) AS (
    SELECT 'raw/pbj/', of_staffing, count(*) FROM joined GROUP BY ALL
    UNION ALL SELECT 'raw/provider/', of_register, count(*) FROM joined GROUP BY ALL
    UNION ALL SELECT raw_prefix, filled, count(*) FROM records
    WHERE raw_prefix = 'raw/quality/' GROUP BY ALL),
names AS (
    SELECT raw_prefix, unnest(declared) AS column_name FROM feeds
    UNION
    SELECT raw_prefix, unnest(header) FROM csv_headers
    WHERE accepted AND file_name IN (SELECT file_name FROM ingested WHERE status = 'uploaded'))
SELECT raw_prefix, column_name,
       CASE raw_prefix WHEN 'raw/quality/' THEN 'quality_measures' ELSE 'fact_staffing_daily' END
           AS table_name,
       NOT list_contains(declared, column_name) AS added,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (list_contains(stored.filled, column_name)), 0)::BIGINT AS filled
FROM names JOIN feeds USING (raw_prefix) LEFT JOIN stored USING (raw_prefix)
WHERE column_name <> key_header GROUP BY ALL
