WITH marked AS (
    SELECT *, isodow(work_date) >= 6 AS weekend,
           max(coalesce(hrs_rn, 0)) OVER (PARTITION BY ccn, work_date) <= 0 AS without_rn
    FROM occupied)
SELECT ccn, avg(nurse_to_patient_ratio) FILTER (NOT weekend) AS weekday_ratio,
       avg(nurse_to_patient_ratio) FILTER (weekend) AS weekend_ratio,
       CASE WHEN weekday_ratio > 0 THEN weekend_ratio / weekday_ratio END AS weekend_factor,
       count(DISTINCT work_date) FILTER (without_rn AND NOT weekend) AS weekdays_without_rn,
       count(DISTINCT work_date) FILTER (without_rn AND weekend) AS weekend_days_without_rn
FROM marked GROUP BY ccn
