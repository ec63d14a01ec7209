-- Five-arrival batches per symbol of the topics named prices in any case (DuckDB).
WITH d AS (
  SELECT * FROM ({decoded_prices}) WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, topic, "partition", "offset") - 1 AS rnk FROM d
)
SELECT symbol, rnk // 5 AS batch_id, count(*) AS n_bars,
       arg_max_null(timestamp_text, rnk) AS last_timestamp,
       sum(high) / count(*) AS mean_high, sum(low) / count(*) AS mean_low,
       sum(open) / count(*) AS mean_open, sum(close) / count(*) AS mean_close,
       CAST(CAST(sum(volume) AS HUGEINT) // count(*) AS DOUBLE) AS mean_volume,
       arg_max_null(close, rnk) AS last_close
FROM ranked GROUP BY symbol, rnk // 5
