WITH starts AS (
    SELECT * FROM snapshots
    WINDOW loads AS (PARTITION BY ccn ORDER BY load_date)
    QUALIFY row_number() OVER loads = 1
         OR provider_name IS DISTINCT FROM lag(provider_name) OVER loads
         OR facility_state IS DISTINCT FROM lag(facility_state) OVER loads
         OR certified_beds IS DISTINCT FROM lag(certified_beds) OVER loads)
SELECT ccn, (row_number() OVER versions)::INTEGER AS version_no, provider_name, facility_state,
       certified_beds, load_date::DATE AS valid_from,
       (lead(load_date) OVER versions)::DATE AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY ccn ORDER BY load_date)
