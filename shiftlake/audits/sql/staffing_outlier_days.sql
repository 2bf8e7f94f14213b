WITH medians AS (
    SELECT ccn, median(hours_per_resident) AS median_value
    FROM days GROUP BY ccn HAVING count(*) >= 14),
spreads AS (
    SELECT ccn, median_value, median(abs(hours_per_resident - median_value)) AS median_deviation
    FROM days JOIN medians USING (ccn) GROUP BY ALL)
SELECT ccn, work_date, hours_per_resident, median_value, median_deviation
FROM days JOIN spreads USING (ccn)
WHERE median_deviation > 0 AND abs(hours_per_resident - median_value) > 5 * median_deviation
