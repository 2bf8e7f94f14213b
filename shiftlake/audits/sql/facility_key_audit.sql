WITH all_rows AS (
    SELECT 'staffing' AS feed, ccn, provnum, load_date FROM staffing
    UNION ALL SELECT 'register', ccn, NULL, load_date FROM register
    UNION ALL SELECT 'quality', cms_certification_number_ccn, NULL, load_date FROM raw_quality)
SELECT ccn, count(*) FILTER (feed = 'staffing') AS staffing_rows,
       count(*) FILTER (feed = 'register') AS provider_rows,
       count(*) FILTER (feed = 'quality') AS quality_rows,
       count(*) FILTER (length(provnum) < 6) AS padded_rows,
       count(*) FILTER (length(provnum) > 6) AS cut_rows, count(DISTINCT provnum) AS spellings,
       count(DISTINCT load_date) FILTER (feed = 'register') AS provider_loads
FROM all_rows GROUP BY ccn
