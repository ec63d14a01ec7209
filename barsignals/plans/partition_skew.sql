-- Per table, topic and partition: records, null keys, distinct keys and the busiest key's share (DuckDB).
WITH r AS (
  SELECT 'price_records' AS source, topic, "partition", decode(key) AS k
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM price_records)
  UNION ALL
  SELECT 'stat_records' AS source, topic, "partition", decode(key) AS k
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stat_records)
), totals AS (
  SELECT source, topic, "partition", count(*) AS records, count(*) FILTER (WHERE k IS NULL) AS null_keys,
         count(DISTINCT k) AS keys
  FROM r GROUP BY source, topic, "partition"
), per_key AS (
  SELECT source, topic, "partition", k, count(*) AS n FROM r WHERE k IS NOT NULL GROUP BY source, topic, "partition", k
), top AS (
  SELECT *, row_number() OVER (PARTITION BY source, topic, "partition" ORDER BY n DESC, k) AS pos FROM per_key
)
SELECT t.source, t.topic, t."partition", t.records, t.null_keys, t.keys, top.k AS top_key,
       top.n / t.records AS top_share
FROM totals t LEFT JOIN top ON top.source = t.source AND top.topic = t.topic AND top."partition" = t."partition" AND top.pos = 1
