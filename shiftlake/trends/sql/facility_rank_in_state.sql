SELECT ccn, year_month, facility_state,
       sum(total_nurse_hours) / sum(mdscensus) AS hours_per_resident, count(*) OVER state AS peers,
       rank() OVER (state ORDER BY sum(total_nurse_hours) / sum(mdscensus) DESC) AS state_rank
FROM occupied JOIN current_register USING (ccn) WHERE facility_state IS NOT NULL
GROUP BY ccn, year_month, facility_state
WINDOW state AS (PARTITION BY facility_state, year_month)
