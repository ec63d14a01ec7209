-- Signals from topic stats, one poll per valid message, per symbol in arrival order (DuckDB).
WITH d AS (
  SELECT * FROM ({decoded_stats}) WHERE is_valid AND topic = 'stats'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, topic, "partition", "offset") - 1 AS poll_id,
         CAST(trunc(mean_volume) AS DOUBLE) AS mv FROM d
), s AS (
  SELECT *, mv * (mean_high + mean_low + mean_open + mean_close) / 4.0 AS statistic FROM ranked
), p AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY poll_id), 0.0) AS previous FROM s
), dl AS (
  SELECT *, CASE WHEN mv = 0 THEN (CASE WHEN statistic - previous > 0 THEN 'Infinity'::DOUBLE
                                          WHEN statistic - previous < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                 ELSE (statistic - previous) / (100 * mv) END AS delta_percentage FROM p
)
SELECT symbol, poll_id, last_timestamp, last_close, statistic, delta_percentage,
       CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage > 0.01 THEN 'sell'
            WHEN delta_percentage < -0.01 THEN 'buy' ELSE 'hold' END AS position
FROM dl
