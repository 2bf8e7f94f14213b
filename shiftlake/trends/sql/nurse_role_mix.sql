WITH roles AS (
    SELECT facility_state, year_month, unnest(['rn', 'lpn', 'cna']) AS nurse_role,
           unnest([hrs_rn, hrs_lpn, hrs_cna]) AS hours,
           unnest([hrs_rn_ctr, hrs_lpn_ctr, hrs_cna_ctr]) AS contracted
    FROM staffing LEFT JOIN current_register USING (ccn)),
totals AS (
    SELECT facility_state, year_month, nurse_role, sum(coalesce(hours, 0)) AS role_hours,
           sum(coalesce(contracted, 0)) AS contract_hours
    FROM roles GROUP BY ALL)
SELECT *, CASE WHEN sum(role_hours) OVER cell > 0 THEN role_hours / sum(role_hours) OVER cell END
              AS role_share,
       CASE WHEN role_hours > 0 THEN contract_hours / role_hours END AS contract_share
FROM totals WINDOW cell AS (PARTITION BY facility_state, year_month)
