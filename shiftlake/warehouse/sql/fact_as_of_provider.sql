WITH known AS (
    SELECT d.ccn, d.work_date, max(r.load_date) AS load_date
    FROM (SELECT DISTINCT ccn, work_date FROM dated) d
    JOIN snapshots r ON r.ccn = d.ccn AND r.load_date::DATE <= d.work_date
    GROUP BY ALL)
SELECT s.ccn, s.work_date, s.load_date, mds_census, r.load_date AS provider_load_date,
       provider_name, facility_state, certified_beds,
       CASE WHEN beds > 0 THEN mds_census / beds END AS bed_utilization_rate
FROM staffing s
LEFT JOIN known k ON k.ccn = s.ccn AND k.work_date = s.work_date
LEFT JOIN snapshots r ON r.ccn = k.ccn AND r.load_date = k.load_date
