WITH pairs AS (
    SELECT measure_code, ratio, adjusted_score AS score
    FROM current_scores
    JOIN (SELECT ccn, avg(nurse_to_patient_ratio) AS ratio FROM staffing GROUP BY ccn) USING (ccn)
    WHERE ratio IS NOT NULL AND adjusted_score IS NOT NULL)
SELECT measure_code, count(score) AS facilities, avg(ratio) AS avg_ratio, avg(score) AS avg_score,
       CASE WHEN min(ratio) < max(ratio) AND min(score) < max(score) THEN corr(ratio, score) END
           AS correlation
FROM (SELECT DISTINCT measure_code FROM raw_quality WHERE measure_code IS NOT NULL)
LEFT JOIN pairs USING (measure_code) GROUP BY measure_code
