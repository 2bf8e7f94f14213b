SELECT ccn, work_date, year_month, min(load_date) OVER day AS first_load_date,
       load_date AS last_load_date, row_count, hours AS total_nurse_hours, census AS mds_census
FROM deliveries WINDOW day AS (PARTITION BY ccn, work_date)
QUALIFY load_date = max(load_date) OVER day
