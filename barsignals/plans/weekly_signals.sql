-- Signals per symbol and ISO week of bar date, each week compared with the symbol's previous week with bars (DuckDB).
WITH d AS (
  SELECT *, regexp_extract(timestamp_text, '^(\d{1,4})-(\d{1,2})-(\d{1,2})(\D|$)', ['y', 'm', 'd']) AS ymd
  FROM ({decoded_prices}) WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), b AS (
  SELECT *, CAST(CASE WHEN ymd.y <> '' THEN make_date(CAST(ymd.y AS INT), 1, 1)
                   + to_months(CAST(ymd.m AS INT) - 1) + to_days(CAST(ymd.d AS INT) - 1) END AS DATE) AS bar_date
  FROM d
), w AS (
  SELECT symbol, CAST(date_trunc('week', bar_date) AS DATE) AS window_start,
         sum(high) / count(*) AS mean_high, sum(low) / count(*) AS mean_low,
         sum(open) / count(*) AS mean_open, sum(close) / count(*) AS mean_close,
         CAST(CAST(sum(volume) AS HUGEINT) // count(*) AS DOUBLE) AS mean_volume,
         arg_max(close, (arrived_at, topic, "partition", "offset")) AS last_close
  FROM b WHERE bar_date IS NOT NULL GROUP BY symbol, CAST(date_trunc('week', bar_date) AS DATE)
), s AS (
  SELECT *, mean_volume * (mean_high + mean_low + mean_open + mean_close) / 4.0 AS statistic FROM w
), p AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY window_start), 0.0) AS previous FROM s
), dl AS (
  SELECT *, CASE WHEN mean_volume = 0 THEN (CASE WHEN statistic - previous > 0 THEN 'Infinity'::DOUBLE
                                                   WHEN statistic - previous < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                 ELSE (statistic - previous) / (100 * mean_volume) END AS delta_percentage FROM p
)
SELECT symbol, window_start, last_close, statistic, delta_percentage,
       CASE WHEN isnan(delta_percentage) THEN 'hold' WHEN delta_percentage > 0.01 THEN 'sell'
            WHEN delta_percentage < -0.01 THEN 'buy' ELSE 'hold' END AS position
FROM dl
