-- Maximal runs of equal consecutive positions per symbol (DuckDB, gaps and islands).
WITH s AS ({trading_signals}),
g AS (SELECT *, batch_id - row_number() OVER (PARTITION BY symbol, position ORDER BY batch_id) AS island FROM s)
SELECT symbol, min(batch_id) AS first_batch, max(batch_id) AS last_batch, position, count(*) AS length
FROM g GROUP BY symbol, position, island
