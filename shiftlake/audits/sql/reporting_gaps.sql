SELECT ccn, work_date + 1 AS gap_start, lead(work_date) OVER by_day - 1 AS gap_end,
       (lead(work_date) OVER by_day - work_date - 1)::INTEGER AS missing_days
FROM (SELECT DISTINCT ccn, work_date FROM dated)
WINDOW by_day AS (PARTITION BY ccn ORDER BY work_date) QUALIFY missing_days > 0
