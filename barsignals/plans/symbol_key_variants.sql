-- Keys that differ only in letter case or surrounding white space, over both topic tables (DuckDB).
WITH r AS (
  SELECT decode(key) AS k FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM price_records)
  UNION ALL
  SELECT decode(key) AS k FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stat_records)
), n AS (
  SELECT k, lower(regexp_replace(k, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS normal FROM r WHERE k IS NOT NULL
)
SELECT normal, list_sort(list(DISTINCT k)) AS variants, count(*) AS records
FROM n GROUP BY normal HAVING count(DISTINCT k) > 1
