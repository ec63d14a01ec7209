-- Consecutive bar dates of a symbol with weekdays missing between them, days counted one by one (DuckDB).
WITH d AS (
  SELECT DISTINCT symbol, bar_date FROM ({daily_bars})
), p AS (
  SELECT symbol, lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS previous_date, bar_date FROM d
), c AS (
  SELECT symbol, previous_date, bar_date, CAST(bar_date - previous_date AS INTEGER) AS calendar_days,
         CAST((SELECT count(*) FROM range(CAST(previous_date + 1 AS TIMESTAMP), CAST(bar_date AS TIMESTAMP),
                                          INTERVAL 1 DAY) t(x)
               WHERE isodow(x) <= 5) AS INTEGER) AS missing_weekdays
  FROM p WHERE previous_date IS NOT NULL
)
SELECT * FROM c WHERE missing_weekdays > 0
