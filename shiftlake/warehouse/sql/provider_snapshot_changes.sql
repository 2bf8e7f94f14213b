WITH steps AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS earlier
    FROM (SELECT DISTINCT load_date FROM register) QUALIFY earlier IS NOT NULL),
older AS (
    SELECT s.load_date, r.* EXCLUDE (load_date)
    FROM steps s JOIN snapshots r ON r.load_date = s.earlier),
newer AS (SELECT r.* FROM steps s JOIN snapshots r ON r.load_date = s.load_date),
compared AS (
    SELECT coalesce(n.load_date, o.load_date) AS load_date, coalesce(n.ccn, o.ccn) AS ccn,
           CASE WHEN o.ccn IS NULL THEN 'added' WHEN n.ccn IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           [name FOR name IN [
               CASE WHEN o.provider_name IS DISTINCT FROM n.provider_name THEN 'provider_name' END,
               CASE WHEN o.facility_state IS DISTINCT FROM n.facility_state THEN 'facility_state' END,
               CASE WHEN o.certified_beds IS DISTINCT FROM n.certified_beds THEN 'certified_beds' END
           ] IF name IS NOT NULL AND o.ccn = n.ccn] AS changed_columns
    FROM older o FULL JOIN newer n ON n.load_date = o.load_date AND n.ccn = o.ccn)
SELECT * FROM compared WHERE change_type <> 'changed' OR len(changed_columns) > 0
