SELECT ccn, work_date, hours_per_resident,
       sum(hours) OVER week / sum(census) OVER week AS hours_per_resident_7d,
       sum(hours) OVER four_weeks / sum(census) OVER four_weeks AS hours_per_resident_28d,
       count(*) OVER four_weeks AS days_28d
FROM days
WINDOW week AS (PARTITION BY ccn ORDER BY work_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY ccn ORDER BY work_date RANGE INTERVAL 27 DAYS PRECEDING)
