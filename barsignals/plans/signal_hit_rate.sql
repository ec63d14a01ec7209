-- Per symbol of the flagship: scored sells and buys, and how often the next batch's mean close moved as advised (DuckDB).
WITH s AS ({trading_signals}), b AS ({price_batches}),
j AS (
  SELECT s.symbol, s.position, c.mean_close AS cur, n.mean_close AS nxt, n.batch_id IS NOT NULL AS scored
  FROM s JOIN b c ON c.symbol = s.symbol AND c.batch_id = s.batch_id
  LEFT JOIN b n ON n.symbol = s.symbol AND n.batch_id = s.batch_id + 1
), g AS (
  SELECT symbol,
         count(*) FILTER (WHERE scored AND position = 'sell') AS sells,
         count(*) FILTER (WHERE scored AND position = 'sell' AND nxt < cur) AS sells_right,
         count(*) FILTER (WHERE scored AND position = 'buy') AS buys,
         count(*) FILTER (WHERE scored AND position = 'buy' AND nxt > cur) AS buys_right
  FROM j GROUP BY symbol
)
SELECT *, CASE WHEN sells + buys > 0 THEN (sells_right + buys_right) / (sells + buys) END AS hit_rate FROM g
