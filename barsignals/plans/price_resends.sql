-- Price messages with the same topic, key and value seen more than once (DuckDB).
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM price_records WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT topic, decode(key) AS symbol, decode(value) AS value, count(*) AS copies,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM r GROUP BY topic, key, value HAVING count(*) > 1
