WITH feeds(raw_prefix, declared) AS (VALUES
    ('raw/pbj/', ['provnum', 'workdate', 'mdscensus', 'hrs_rn', 'hrs_lpn', 'hrs_cna', 'hrs_rn_ctr',
                  'hrs_lpn_ctr', 'hrs_cna_ctr', 'hrs_admin', 'hrs_medaide']),
    ('raw/provider/', ['cms certification number (ccn)', 'provider name', 'provider address',
                       'provider city', 'provider state', 'ownership type',
                       'number of certified beds', 'remarks']),
    ('raw/quality/', ['cms certification number (ccn)', 'measure code', 'measure description',
                      'resident type', 'adjusted score', 'observed score', 'expected score',
                      'footnote', 'measure period']))
SELECT file_name, raw_prefix,
       list_sort([c FOR c IN declared IF NOT list_contains(header, c)]) AS absent_columns,
       list_sort([c FOR c IN list_distinct(header) IF NOT list_contains(declared, c)])
           AS unknown_columns,
       list_sort([c FOR c IN list_distinct(header) IF len([h FOR h IN header IF h = c]) > 1])
           AS repeated_columns
FROM csv_headers JOIN feeds USING (raw_prefix)
WHERE accepted AND len(absent_columns) + len(unknown_columns) + len(repeated_columns) > 0
