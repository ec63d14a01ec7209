-- One daily OHLCV bar per symbol and lenient bar date, from the topics named prices in any case (DuckDB).
WITH d AS (
  SELECT *, regexp_extract(timestamp_text, '^(\d{1,4})-(\d{1,2})-(\d{1,2})(\D|$)', ['y', 'm', 'd']) AS ymd
  FROM ({decoded_prices}) WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), b AS (
  SELECT *, CASE WHEN ymd.y <> '' THEN make_date(CAST(ymd.y AS INT), 1, 1)
                   + to_months(CAST(ymd.m AS INT) - 1) + to_days(CAST(ymd.d AS INT) - 1) END AS bar_date
  FROM d
)
SELECT symbol, CAST(bar_date AS DATE) AS bar_date,
       arg_min(open, (arrived_at, topic, "partition", "offset")) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, (arrived_at, topic, "partition", "offset")) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS records
FROM b WHERE bar_date IS NOT NULL GROUP BY symbol, CAST(bar_date AS DATE)
