-- The signal of each symbol's most recent batch, with that batch's bar count (DuckDB).
WITH s AS ({trading_signals}), b AS ({price_batches}),
last AS (SELECT symbol, max(batch_id) AS batch_id FROM s GROUP BY symbol)
SELECT s.symbol, s.batch_id, b.n_bars, s.last_timestamp, s.last_close, s.delta_percentage, s.position
FROM s JOIN last USING (symbol, batch_id) JOIN b USING (symbol, batch_id)
