-- Valid price records whose bar date is older than one that arrived before them for the same symbol (DuckDB).
WITH d AS (
  SELECT *, regexp_extract(timestamp_text, '^(\d{1,4})-(\d{1,2})-(\d{1,2})(\D|$)', ['y', 'm', 'd', 'rest']) AS p
  FROM ({decoded_prices})
  WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), dated AS (
  SELECT *, CAST(make_date(CAST(p.y AS INTEGER), 1, 1) + to_months(CAST(p.m AS INTEGER) - 1)
                 + to_days(CAST(p.d AS INTEGER) - 1) AS DATE) AS bar_date
  FROM d WHERE p.y <> ''
), w AS (
  SELECT *, max(bar_date) OVER (PARTITION BY symbol ORDER BY arrived_at, topic, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM dated
)
SELECT topic, "partition", "offset", symbol, bar_date, newest_before,
       CAST(newest_before - bar_date AS INTEGER) AS days_behind, arrived_at
FROM w WHERE newest_before > bar_date
