WITH known AS (
    SELECT ccn, work_date, avg(mdscensus) AS census,
           lead(work_date) OVER (PARTITION BY ccn ORDER BY work_date) - work_date AS step
    FROM dated WHERE mdscensus >= 0 GROUP BY ccn, work_date)
SELECT ccn, work_date, census, false AS filled FROM known
UNION ALL
SELECT ccn, work_date + unnest(range(1, step))::INTEGER, census, true FROM known WHERE step <= 8
