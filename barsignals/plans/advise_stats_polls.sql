-- Signals where each poll averages three consecutive stats messages of a symbol without weights (DuckDB).
WITH d AS (
  SELECT * FROM ({decoded_stats}) WHERE is_valid AND topic = 'stats'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, topic, "partition", "offset") - 1 AS rnk FROM d
), polls AS (
  SELECT symbol, rnk // 3 AS poll_id, count(*) AS n_records,
         arg_max_null(last_timestamp, rnk) AS last_timestamp, arg_max_null(last_close, rnk) AS last_close,
         sum(mean_high) / count(*) AS mh, sum(mean_low) / count(*) AS ml,
         sum(mean_open) / count(*) AS mo, sum(mean_close) / count(*) AS mc,
         CAST(trunc(CAST(sum(CAST(trunc(mean_volume) AS HUGEINT)) AS DOUBLE) / count(*)) AS DOUBLE) AS mv
  FROM ranked GROUP BY symbol, rnk // 3
), s AS (
  SELECT *, mv * (mh + ml + mo + mc) / 4.0 AS statistic FROM polls
), p AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY poll_id), 0.0) AS previous FROM s
), dl AS (
  SELECT *, CASE WHEN mv = 0 THEN (CASE WHEN statistic - previous > 0 THEN 'Infinity'::DOUBLE
                                          WHEN statistic - previous < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                 ELSE (statistic - previous) / (100 * mv) END AS delta_percentage FROM p
)
SELECT symbol, poll_id, n_records, last_timestamp, last_close, statistic, delta_percentage,
       CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage > 0.01 THEN 'sell'
            WHEN delta_percentage < -0.01 THEN 'buy' ELSE 'hold' END AS position
FROM dl
