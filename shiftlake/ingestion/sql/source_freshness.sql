WITH grid AS (
    SELECT e.file_name, r.polled_at,
           (e.file_name, r.polled_at) IN (SELECT file_name, polled_at FROM listing_polls) AS listed
    FROM expected_files e LEFT JOIN (SELECT DISTINCT polled_at FROM listing_polls) r ON true),
stretches AS (
    SELECT *, count(*) FILTER (listed) OVER (PARTITION BY file_name ORDER BY polled_at) AS stretch
    FROM grid),
lengths AS (
    SELECT *, count(polled_at) FILTER (NOT listed) OVER (PARTITION BY file_name, stretch) AS missed
    FROM stretches)
SELECT file_name, count(*) FILTER (listed) AS runs_listed,
       count(polled_at) FILTER (NOT listed) AS runs_missing, max(missed) AS longest_missing,
       max(polled_at) FILTER (listed) AS last_listed_at,
       (SELECT count(DISTINCT modified_time) FROM listing_polls p
        WHERE p.file_name = lengths.file_name) AS stamps_seen
FROM lengths GROUP BY file_name
