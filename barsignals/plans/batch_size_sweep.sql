-- Signal counts per symbol for batches of 1, 2, 5, 10 and 20 arrivals, each size on its own (DuckDB).
WITH d AS (
  SELECT * FROM ({decoded_prices}) WHERE is_valid AND regexp_full_match(topic, 'prices', 'i')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_at, topic, "partition", "offset") - 1 AS rnk FROM d
), sizes AS (
  SELECT unnest([1, 2, 5, 10, 20]) AS n
), b AS (
  SELECT symbol, n, rnk // n AS batch_id,
         sum(high) / count(*) AS mh, sum(low) / count(*) AS ml, sum(open) / count(*) AS mo, sum(close) / count(*) AS mc,
         CAST(CAST(sum(volume) AS HUGEINT) // count(*) AS DOUBLE) AS mv
  FROM ranked CROSS JOIN sizes GROUP BY symbol, n, rnk // n
), s AS (
  SELECT *, mv * (mh + ml + mo + mc) / 4.0 AS statistic FROM b
), p AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol, n ORDER BY batch_id), 0.0) AS previous FROM s
), dl AS (
  SELECT *, CASE WHEN mv = 0 THEN (CASE WHEN statistic - previous > 0 THEN 'Infinity'::DOUBLE
                                          WHEN statistic - previous < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END)
                 ELSE (statistic - previous) / (100 * mv) END AS delta_percentage FROM p
)
SELECT symbol, CAST(n AS INTEGER) AS n, count(*) AS batches,
       count(*) FILTER (WHERE NOT isnan(delta_percentage) AND delta_percentage > 0.01) AS sells,
       count(*) FILTER (WHERE NOT isnan(delta_percentage) AND delta_percentage < -0.01) AS buys,
       count(*) FILTER (WHERE isnan(delta_percentage) OR delta_percentage BETWEEN -0.01 AND 0.01) AS holds
FROM dl GROUP BY symbol, n
