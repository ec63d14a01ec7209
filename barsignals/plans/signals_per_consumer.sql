-- Signals per advise consumer group: its own topic and symbol (exact), one poll per valid message, its own
-- threshold (DuckDB).
WITH g AS (
  SELECT group_id, subscription AS topic, symbol, threshold FROM consumer_groups
  WHERE role = 'advise' AND threshold IS NOT NULL
), d AS (
  SELECT g.group_id, g.threshold, s.* FROM ({decoded_stats}) s JOIN g ON s.topic = g.topic AND s.symbol = g.symbol
  WHERE s.is_valid
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY arrived_at, topic, "partition", "offset") - 1 AS poll_id,
         CAST(trunc(mean_volume) AS DOUBLE) AS mv FROM d
), s AS (
  SELECT *, mv * (mean_high + mean_low + mean_open + mean_close) / 4.0 AS statistic FROM ranked
), p AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY group_id ORDER BY poll_id), 0.0) AS previous FROM s
), dl AS (
  SELECT *, CASE WHEN mv = 0 THEN (CASE WHEN statistic - previous > 0 THEN 'Infinity'::DOUBLE
                                          WHEN statistic - previous < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                 ELSE (statistic - previous) / (100 * mv) END AS delta_percentage FROM p
)
SELECT group_id, symbol, poll_id, last_timestamp, last_close, delta_percentage,
       CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage > threshold THEN 'sell'
            WHEN delta_percentage < -threshold THEN 'buy' ELSE 'hold' END AS position
FROM dl
