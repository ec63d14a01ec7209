-- One price record per distinct topic, key and value: the first to arrive (DuckDB).
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM price_records)
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       decode(any_value(key)) AS symbol, min("timestamp") AS "timestamp", count(*) AS copies
FROM r GROUP BY topic, key, value
