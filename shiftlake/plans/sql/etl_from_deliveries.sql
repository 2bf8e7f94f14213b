SELECT 'fact_staffing_daily' AS table_name, year_month, count(*) AS row_count,
       count(DISTINCT ccn) AS facilities, sum(hours) AS total_nurse_hours,
       avg(hours / census) FILTER (census > 0) AS avg_ratio,
       avg(census / beds) FILTER (beds > 0) AS avg_utilization
FROM delivered_records LEFT JOIN delivered_beds USING (ccn) GROUP BY year_month
UNION ALL
SELECT 'dim_facility', NULL, count(DISTINCT [ccn]), count(DISTINCT ccn), NULL, NULL, NULL
FROM delivered_records
UNION ALL
SELECT 'quality_measures', NULL, count(*),
       count(DISTINCT fields[list_position(header, 'cms certification number (ccn)')]),
       NULL, NULL, NULL
FROM good_records WHERE raw_prefix = 'raw/quality/'
