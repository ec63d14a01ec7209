-- Five-arrival batch signals per symbol (DuckDB), from the topics named prices in any case.
WITH s AS (
  SELECT *, mean_volume * (mean_high + mean_low + mean_open + mean_close) / 4.0 AS statistic FROM ({price_batches})
), p AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY batch_id), 0.0) AS previous FROM s
), dl AS (
  SELECT *, CASE WHEN mean_volume = 0 THEN (CASE WHEN statistic - previous > 0 THEN 'Infinity'::DOUBLE
                                                   WHEN statistic - previous < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                 ELSE (statistic - previous) / (100 * mean_volume) END AS delta_percentage FROM p
)
SELECT symbol, batch_id, last_timestamp, last_close, statistic, delta_percentage,
       CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage > 0.01 THEN 'sell'
            WHEN delta_percentage < -0.01 THEN 'buy' ELSE 'hold' END AS position
FROM dl
