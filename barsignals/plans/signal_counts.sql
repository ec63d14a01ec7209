-- Per symbol: batches and their positions from the five-arrival signals (DuckDB).
WITH t AS ({trading_signals})
SELECT symbol, count(*) AS batches,
       count(*) FILTER (WHERE position = 'sell') AS sells,
       count(*) FILTER (WHERE position = 'buy') AS buys,
       count(*) FILTER (WHERE position = 'hold') AS holds,
       count(*) FILTER (WHERE isinf(delta_percentage)) AS infinite,
       count(*) FILTER (WHERE isnan(delta_percentage)) AS undefined
FROM t GROUP BY symbol
