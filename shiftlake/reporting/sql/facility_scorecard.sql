WITH kpis AS (
    SELECT ccn, provider_name, facility_state,
           avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
           avg(bed_utilization_rate) AS avg_bed_utilization_rate
    FROM enriched WHERE ccn IS NOT NULL GROUP BY ALL)
SELECT k.*, count(q.ccn) AS measures_scored,
       count(*) FILTER (observed_score > expected_score) AS measures_worse,
       avg(observed_score / expected_score) AS avg_observed_to_expected
FROM kpis k LEFT JOIN current_scores q
    ON q.ccn = k.ccn AND observed_score IS NOT NULL AND expected_score > 0
GROUP BY ALL
