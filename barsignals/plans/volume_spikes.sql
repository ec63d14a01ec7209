-- Bars with more than three times the previous five-arrival batch's integer mean volume of the symbol (DuckDB).
WITH d AS (
  SELECT * FROM ({decoded_prices}) WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, topic, "partition", "offset") - 1 AS rnk FROM d
), b AS (
  SELECT symbol, rnk // 5 AS batch_id, CAST(CAST(sum(volume) AS HUGEINT) // count(*) AS DOUBLE) AS mean_volume
  FROM ranked GROUP BY symbol, rnk // 5
)
SELECT r.symbol, r.rnk // 5 AS batch_id, r.rnk AS "rank", r.timestamp_text, r.volume,
       b.mean_volume AS trailing_mean_volume,
       CASE WHEN b.mean_volume > 0 THEN r.volume / b.mean_volume END AS ratio, r.topic, r."partition", r."offset"
FROM ranked r JOIN b ON r.symbol = b.symbol AND b.batch_id = r.rnk // 5 - 1
WHERE r.volume > 3.0 * b.mean_volume
