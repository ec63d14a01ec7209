-- Counts of position changes from each batch to the next, per symbol (DuckDB).
WITH s AS ({trading_signals})
SELECT a.symbol, a.position AS from_position, b.position AS to_position, count(*) AS transitions
FROM s a JOIN s b ON a.symbol = b.symbol AND b.batch_id = a.batch_id + 1
GROUP BY a.symbol, a.position, b.position
