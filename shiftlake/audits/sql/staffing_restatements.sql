SELECT ccn, work_date, load_date, lag(load_date) OVER loads AS previous_load_date,
       lag(hours) OVER loads AS previous_hours, hours AS new_hours,
       lag(census) OVER loads AS previous_census, census AS new_census
FROM deliveries WINDOW loads AS (PARTITION BY ccn, work_date ORDER BY load_date)
QUALIFY new_census <> previous_census OR abs(new_hours - previous_hours) > 0.001
