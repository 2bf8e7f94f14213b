SELECT year_month,
       CASE WHEN bed_utilization_rate IS NULL THEN 'unknown'
            WHEN bed_utilization_rate < 0.5 THEN 'under_50'
            WHEN bed_utilization_rate < 0.7 THEN '50_to_70'
            WHEN bed_utilization_rate < 0.9 THEN '70_to_90'
            WHEN bed_utilization_rate <= 1 THEN '90_to_100'
            ELSE 'over_100' END AS band,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS month_share,
       avg(nurse_to_patient_ratio) AS avg_ratio
FROM fact GROUP BY year_month, band
