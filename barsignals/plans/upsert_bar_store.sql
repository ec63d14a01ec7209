-- The bar store keyed by symbol and bar text: the last-arriving valid record wins (DuckDB).
WITH d AS (
  SELECT * FROM ({decoded_prices}) WHERE is_valid AND timestamp_text IS NOT NULL
)
SELECT symbol, timestamp_text AS bar_text,
       arg_max(open, (arrived_at, topic, "partition", "offset")) AS open,
       arg_max(high, (arrived_at, topic, "partition", "offset")) AS high,
       arg_max(low, (arrived_at, topic, "partition", "offset")) AS low,
       arg_max(close, (arrived_at, topic, "partition", "offset")) AS close,
       arg_max(volume, (arrived_at, topic, "partition", "offset")) AS volume,
       max(arrived_at) AS arrived_at,
       count(*) AS versions,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS changed
FROM d GROUP BY symbol, timestamp_text
