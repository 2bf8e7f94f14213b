WITH low AS (
    SELECT *, work_date - 1 IS DISTINCT FROM lag(work_date) OVER (PARTITION BY ccn ORDER BY work_date)
                  AS starts
    FROM days WHERE hours < 3 * census),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ccn ORDER BY work_date) AS spell FROM low)
SELECT ccn, min(work_date) AS spell_start, max(work_date) AS spell_end,
       count(*)::INTEGER AS spell_days, sum(hours) / sum(census) AS hours_per_resident
FROM numbered GROUP BY ccn, spell HAVING count(*) >= 3
