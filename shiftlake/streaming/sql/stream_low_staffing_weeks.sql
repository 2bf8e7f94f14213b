SELECT ccn, date_trunc('week', work_date)::DATE AS week_start, count(*) AS row_count,
       sum(total_nurse_hours) / sum(mdscensus) AS hours_per_resident
FROM occupied GROUP BY ccn, week_start HAVING sum(total_nurse_hours) < 3 * sum(mdscensus)
