-- Per symbol with at least ten scored batches: the threshold with the best score on the first 80% of them,
-- ties to the larger threshold, and how it scores on the rest (DuckDB).
WITH s AS ({trading_signals}), b AS ({price_batches}),
j AS (
  SELECT s.symbol, s.batch_id, s.delta_percentage AS d,
         n.mean_close < c.mean_close AS down, n.mean_close > c.mean_close AS up
  FROM s JOIN b c ON c.symbol = s.symbol AND c.batch_id = s.batch_id
  JOIN b n ON n.symbol = s.symbol AND n.batch_id = s.batch_id + 1
), m AS (
  SELECT symbol, count(*) AS m FROM j GROUP BY symbol
), t AS (
  SELECT unnest([0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5]::DOUBLE[]) AS t
), x AS (
  SELECT j.*, j.batch_id < floor(m.m * 0.8) AS train, t.t,
         CASE WHEN isnan(d) THEN 'hold' WHEN d > t.t THEN 'sell' WHEN d < -t.t THEN 'buy' ELSE 'hold' END AS p
  FROM j JOIN m ON j.symbol = m.symbol, t WHERE m.m >= 10
), g AS (
  SELECT symbol, t,
         count(*) FILTER (WHERE train AND ((p = 'sell' AND down) OR (p = 'buy' AND up)))
           - count(*) FILTER (WHERE train AND ((p = 'sell' AND NOT down) OR (p = 'buy' AND NOT up))) AS train_score,
         count(*) FILTER (WHERE NOT train AND ((p = 'sell' AND down) OR (p = 'buy' AND up))) AS test_right,
         count(*) FILTER (WHERE NOT train AND ((p = 'sell' AND NOT down) OR (p = 'buy' AND NOT up))) AS test_wrong
  FROM x GROUP BY symbol, t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY train_score DESC, t DESC) AS k FROM g
)
SELECT symbol, t AS threshold, train_score, test_right, test_wrong FROM r WHERE k = 1
