-- Undecodable price messages with the first failing reason and the missing field names in order (DuckDB).
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM price_records
), t AS (
  SELECT topic, "partition", "offset", decode(key) AS symbol, decode(value) AS value,
         CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
              WHEN NOT json_valid(decode(value)) THEN 'not_json'
              WHEN json_type(decode(value)) <> 'OBJECT' THEN 'not_object' END AS early
  FROM r
), m AS (
  SELECT *, CASE WHEN early IS NULL
                 THEN list_filter(['timestamp', 'open', 'high', 'low', 'close', 'volume'], lambda n: NOT list_contains(json_keys(value), n)) END AS absent
  FROM t
)
SELECT topic, "partition", "offset", symbol,
       coalesce(early, CASE WHEN len(absent) > 0 THEN 'missing_field' END) AS reason,
       CASE WHEN early IS NULL AND len(absent) > 0 THEN absent ELSE []::VARCHAR[] END AS missing,
       value
FROM m WHERE early IS NOT NULL OR len(absent) > 0
