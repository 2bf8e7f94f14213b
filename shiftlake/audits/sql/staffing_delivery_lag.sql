SELECT year_month, load_date, count(*) AS new_days, avg(load_date::DATE - work_date) AS avg_lag_days,
       sum(count(*)) OVER (month ORDER BY load_date) / sum(count(*)) OVER month AS share_known
FROM (SELECT ccn, work_date, year_month, min(load_date) AS load_date FROM dated GROUP BY ALL)
GROUP BY year_month, load_date WINDOW month AS (PARTITION BY year_month)
