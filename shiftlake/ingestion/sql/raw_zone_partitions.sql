WITH all_keys AS (
    SELECT 'raw/pbj/' AS raw_prefix, load_date, provnum AS number FROM raw_pbj
    UNION ALL SELECT 'raw/provider/', load_date, cms_certification_number_ccn FROM raw_provider
    UNION ALL SELECT 'raw/quality/', load_date, cms_certification_number_ccn FROM raw_quality)
SELECT raw_prefix, load_date, count(*) AS row_count,
       count(*) FILTER (number IS NULL OR number = '') AS null_keys,
       count(DISTINCT nullif(number, '')) AS distinct_keys
FROM all_keys GROUP BY ALL
