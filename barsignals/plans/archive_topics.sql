-- Records, offsets and bytes that an archive of all topics holds per partition and arrival day (DuckDB).
WITH r AS (
  SELECT DISTINCT 'price_records' AS source, topic, "partition", "offset", "timestamp", key, value FROM price_records
  UNION ALL
  SELECT DISTINCT 'stat_records', topic, "partition", "offset", "timestamp", key, value FROM stat_records
  UNION ALL
  SELECT DISTINCT 'summary_records', topic, "partition", "offset", "timestamp", key, value FROM summary_records
)
SELECT source, topic, "partition", CAST("timestamp" AS DATE) AS arrival_date, count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM r GROUP BY ALL
