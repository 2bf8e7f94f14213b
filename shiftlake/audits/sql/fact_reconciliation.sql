WITH matched AS (
    SELECT *, (SELECT count(*) FROM register r WHERE r.ccn = s.ccn) AS matches FROM staffing s),
raw_months AS (
    SELECT year_month, count(*) AS raw_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
           count(*) FILTER (matches > 1) AS multiplied_rows, sum(total_nurse_hours) AS raw_hours
    FROM matched GROUP BY ALL),
fact_months AS (
    SELECT year_month, count(*) AS fact_rows, sum(total_nurse_hours) AS fact_hours
    FROM fact GROUP BY ALL)
SELECT r.year_month, raw_rows, unmatched_rows, multiplied_rows, fact_rows, raw_hours, fact_hours
FROM raw_months r JOIN fact_months f ON f.year_month IS NOT DISTINCT FROM r.year_month
