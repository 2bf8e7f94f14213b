WITH RECURSIVE marks AS (
    SELECT DISTINCT ccn, nullif(lower(trim(provider_city, ' ')), '') AS city,
           nullif(lower(trim(provider_address, ' ')), '') AS address,
           nullif(lower(trim(provider_name, ' ')), '') AS name
    FROM register WHERE ccn IS NOT NULL),
links AS (
    SELECT DISTINCT a.ccn AS one, b.ccn AS other
    FROM marks a JOIN marks b ON a.city = b.city AND (a.address = b.address OR a.name = b.name)),
reached (ccn, other) AS (
    SELECT ccn, ccn FROM marks
    UNION SELECT r.ccn, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT ccn, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY ccn
