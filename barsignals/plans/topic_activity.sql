-- Records, valid records, symbols, partitions and arrival span per table and topic (DuckDB).
WITH d AS (
  SELECT 'price_records' AS source, topic, "partition", symbol, is_valid, arrived_at FROM ({decoded_prices})
  UNION ALL
  SELECT 'stat_records' AS source, topic, "partition", symbol, is_valid, arrived_at FROM ({decoded_stats})
)
SELECT source, topic, count(*) AS records, count(*) FILTER (WHERE is_valid) AS valid_records,
       count(DISTINCT symbol) AS symbols, count(DISTINCT "partition") AS partitions,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM d GROUP BY source, topic
