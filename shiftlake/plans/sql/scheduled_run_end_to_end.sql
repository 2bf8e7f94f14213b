WITH landed AS (SELECT file_name FROM ingested WHERE status = 'uploaded'),
records AS (
    SELECT ccn, year_month, total_nurse_hours AS hours, mds_census AS census FROM staffing
    UNION ALL
    SELECT ccn, year_month, hours, census FROM delivered_records JOIN landed USING (file_name)),
register_rows AS (
    SELECT ccn, beds FROM register
    UNION ALL
    SELECT ccn, beds FROM delivered_beds JOIN landed USING (file_name))
SELECT year_month, count(*) AS fact_rows,
       avg(hours / census) FILTER (census > 0) AS avg_nurse_to_patient_ratio,
       avg(census / beds) FILTER (beds > 0) AS avg_bed_utilization_rate,
       sum(hours) AS total_nurse_hours, avg(census) AS avg_mds_census
FROM records LEFT JOIN register_rows USING (ccn) GROUP BY year_month
