-- The ten symbols with the most volume per topic (DuckDB).
WITH t AS (
  SELECT topic, symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM ({decoded_prices}) WHERE is_valid GROUP BY topic, symbol
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY total_volume DESC, symbol ASC) AS INT) AS rank FROM t
)
SELECT topic, rank, symbol, total_volume FROM r WHERE rank <= 10
