-- DuckDB counts edits in bytes, so each pair's characters are first recoded to one byte each.
WITH names AS (
    SELECT DISTINCT ccn, lower(trim(provider_city, ' ')) AS city,
           regexp_extract_all(lower(trim(provider_name, ' ')), '(?s).') AS letters
    FROM register WHERE ccn IS NOT NULL AND city <> '' AND trim(provider_name, ' ') <> ''),
pairs AS (
    SELECT a.ccn AS ccn_a, b.ccn AS ccn_b, a.letters AS one, b.letters AS other,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM names a JOIN names b ON a.city = b.city AND a.ccn < b.ccn)
SELECT ccn_a, ccn_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')))::INTEGER AS edits
FROM pairs GROUP BY ccn_a, ccn_b HAVING edits <= 2
