-- The latest valid stats message per topic and symbol (DuckDB).
WITH d AS (SELECT * FROM ({decoded_stats}) WHERE is_valid)
SELECT topic, symbol,
       arg_max_null(last_timestamp, (arrived_at, "partition", "offset")) AS last_timestamp,
       arg_max(mean_high, (arrived_at, "partition", "offset")) AS mean_high,
       arg_max(mean_low, (arrived_at, "partition", "offset")) AS mean_low,
       arg_max(mean_open, (arrived_at, "partition", "offset")) AS mean_open,
       arg_max(mean_close, (arrived_at, "partition", "offset")) AS mean_close,
       arg_max(mean_volume, (arrived_at, "partition", "offset")) AS mean_volume,
       arg_max(last_close, (arrived_at, "partition", "offset")) AS last_close,
       max(arrived_at) AS arrived_at,
       arg_max("offset", (arrived_at, "partition", "offset")) AS "offset"
FROM d GROUP BY topic, symbol
