-- Arrival runs per topic and symbol: a gap of more than ten minutes starts a new run (DuckDB).
WITH d AS (
  SELECT *, regexp_extract(timestamp_text, '^(\d{1,4})-(\d{1,2})-(\d{1,2})(\D|$)', ['y', 'm', 'd', 'rest']) AS p
  FROM ({decoded_prices}) WHERE symbol IS NOT NULL
), dated AS (
  SELECT *, CASE WHEN is_valid AND p.y <> '' THEN CAST(make_date(CAST(p.y AS INTEGER), 1, 1) + to_months(CAST(p.m AS INTEGER) - 1)
                                                       + to_days(CAST(p.d AS INTEGER) - 1) AS DATE) END AS bar_date
  FROM d
), flagged AS (
  SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL OR arrived_at - lag(arrived_at) OVER w > INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM dated WINDOW w AS (PARTITION BY topic, symbol ORDER BY arrived_at)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY topic, symbol ORDER BY arrived_at, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged
)
SELECT topic, symbol, min(arrived_at) AS run_start, max(arrived_at) AS run_end, count(*) AS records,
       count(*) FILTER (WHERE is_valid) AS valid_records, min(bar_date) AS first_bar_date, max(bar_date) AS last_bar_date
FROM runs GROUP BY topic, symbol, run
