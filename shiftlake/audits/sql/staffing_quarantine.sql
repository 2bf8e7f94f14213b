WITH checked AS (
    SELECT *, coalesce(regexp_full_match(provnum, '[0-9A-Z]{1,6}'), false) AS valid_key,
           [reason FOR reason IN [
               CASE WHEN NOT valid_key THEN 'bad_key' END,
               CASE WHEN valid_key AND ccn NOT IN (SELECT ccn FROM snapshots)
                    THEN 'unknown_facility' END,
               CASE WHEN work_date IS NULL THEN 'bad_date' END,
               CASE WHEN least(mdscensus, hrs_rn, hrs_lpn, hrs_cna) < 0 THEN 'negative_value' END
           ] IF reason IS NOT NULL] AS reasons
    FROM staffing)
SELECT provnum, workdate, load_date, mdscensus, hrs_rn, hrs_lpn, hrs_cna, reasons
FROM checked WHERE len(reasons) > 0
