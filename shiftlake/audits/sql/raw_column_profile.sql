WITH cells AS (
    SELECT 'raw_pbj' AS table_name, * FROM (
        SELECT load_date, length(provnum)::DOUBLE AS provnum, length(workdate)::DOUBLE AS workdate,
               mdscensus::DOUBLE AS mdscensus, COLUMNS('^hrs_')
        FROM raw_pbj) UNPIVOT INCLUDE NULLS (measured FOR column_name IN (* EXCLUDE (load_date)))
    UNION ALL
    SELECT 'raw_provider', * FROM (
        SELECT load_date, length(COLUMNS(* EXCLUDE (load_date)))::DOUBLE AS '\0'
        FROM raw_provider) UNPIVOT INCLUDE NULLS (measured FOR column_name IN (* EXCLUDE (load_date)))
    UNION ALL
    SELECT 'raw_quality', * FROM (
        SELECT load_date, COLUMNS('_score$'),
               length(COLUMNS('^(cms|measure|resident|footnote).*'))::DOUBLE AS '\0'
        FROM raw_quality) UNPIVOT INCLUDE NULLS (measured FOR column_name IN (* EXCLUDE (load_date))))
SELECT table_name, load_date, column_name, count(*) AS row_count,
       count(*) - count(measured) AS null_count,
       count(*) FILTER (measured = 0 AND NOT regexp_matches(column_name, '^hrs_|^mdscensus$|_score$'))
           AS empty_count,
       min(measured) AS min_value, max(measured) AS max_value
FROM cells GROUP BY ALL
