SELECT facility_state, work_date, count(DISTINCT ccn) AS facilities, avg(mds_census) AS avg_census,
       sum(sum(mds_census)) OVER week / sum(count(*)) OVER week AS avg_census_7d
FROM dated LEFT JOIN current_register USING (ccn) GROUP BY facility_state, work_date
WINDOW week AS (PARTITION BY facility_state ORDER BY work_date RANGE INTERVAL 6 DAYS PRECEDING)
