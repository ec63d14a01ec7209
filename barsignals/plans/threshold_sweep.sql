-- Sell, buy and hold counts per symbol for each of seven thresholds (DuckDB).
WITH s AS ({trading_signals}),
t AS (SELECT CAST(unnest([0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5]) AS DOUBLE) AS threshold)
SELECT s.symbol, t.threshold,
       count(*) FILTER (WHERE NOT isnan(delta_percentage) AND delta_percentage > t.threshold) AS sells,
       count(*) FILTER (WHERE NOT isnan(delta_percentage) AND delta_percentage < -t.threshold) AS buys,
       count(*) FILTER (WHERE isnan(delta_percentage) OR delta_percentage BETWEEN -t.threshold AND t.threshold) AS holds
FROM s CROSS JOIN t GROUP BY s.symbol, t.threshold
