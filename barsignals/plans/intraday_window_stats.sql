-- Hourly summaries of price bars whose timestamp text carries a time of day after the date (DuckDB).
WITH d AS (
  SELECT *, regexp_extract(timestamp_text, '^(\d{1,4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?$',
                           ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS t
  FROM ({decoded_prices}) WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), b AS (
  SELECT *, CAST(make_date(CAST(t.y AS INT), 1, 1) + to_months(CAST(t.m AS INT) - 1) + to_days(CAST(t.d AS INT) - 1)
                 AS DATE) AS bar_date,
         CAST(t.hh AS INT) AS hh, CAST(t.mi AS INT) AS mi, CASE WHEN t.ss = '' THEN 0 ELSE CAST(t.ss AS INT) END AS ss
  FROM d WHERE t.y <> ''
)
SELECT symbol, CAST(bar_date AS TIMESTAMP) + to_hours(hh) AS window_start, count(*) AS n_bars,
       sum(open) / count(*) AS mean_open, sum(high) / count(*) AS mean_high,
       sum(low) / count(*) AS mean_low, sum(close) / count(*) AS mean_close,
       CAST(CAST(sum(volume) AS HUGEINT) // count(*) AS DOUBLE) AS mean_volume,
       arg_max(close, (arrived_at, topic, "partition", "offset")) AS last_close
FROM b WHERE hh <= 23 AND mi <= 59 AND ss <= 59
GROUP BY symbol, CAST(bar_date AS TIMESTAMP) + to_hours(hh)
