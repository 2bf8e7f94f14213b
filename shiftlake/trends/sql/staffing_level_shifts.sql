WITH splits AS (
    SELECT ccn, work_date AS shift_date, avg(hours_per_resident) OVER earlier AS mean_before,
           avg(hours_per_resident) OVER later AS mean_after,
           var_pop(hours_per_resident) OVER earlier * count(*) OVER earlier
               + var_pop(hours_per_resident) OVER later * count(*) OVER later AS squared_error
    FROM days
    WINDOW earlier AS (PARTITION BY ccn ORDER BY work_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY ccn ORDER BY work_date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 28 AND count(*) OVER later >= 28)
SELECT ccn, shift_date, mean_before, mean_after FROM splits
QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY round(squared_error, 9), shift_date) = 1
