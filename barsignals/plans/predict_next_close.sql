-- Per symbol with at least three batches: least-squares trend of mean close over all batches but the last,
-- evaluated at the last (DuckDB).
WITH b AS ({price_batches}),
l AS (SELECT symbol, max(batch_id) AS last, count(*) AS batches FROM b GROUP BY symbol),
f AS (
  SELECT b.symbol, regr_intercept(mean_close, batch_id) AS a, regr_slope(mean_close, batch_id) AS b
  FROM b JOIN l ON b.symbol = l.symbol WHERE b.batch_id < l.last AND l.batches >= 3 GROUP BY b.symbol
)
SELECT f.symbol, f.a, f.b, f.a + f.b * l.last AS predicted, x.mean_close AS actual,
       abs(f.a + f.b * l.last - x.mean_close) AS abs_error
FROM f JOIN l ON f.symbol = l.symbol JOIN b x ON x.symbol = f.symbol AND x.batch_id = l.last
