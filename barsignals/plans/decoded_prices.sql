-- Decoded price records (DuckDB): one row per (topic, partition, offset) with validity and typed fields.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM price_records
), t AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrived_at,
         decode(key) AS symbol, decode(value) AS v,
         CASE WHEN key IS NULL OR value IS NULL OR NOT json_valid(decode(value)) THEN false
              WHEN json_type(decode(value)) <> 'OBJECT' THEN false
              ELSE list_has_all(json_keys(decode(value)), ['timestamp','open','high','low','close','volume']) END AS is_valid
  FROM r
), f AS (
  SELECT *,
    CASE WHEN is_valid THEN json_extract_string(v, '$.timestamp') END AS timestamp_text,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.open'), e' \t\n\r\f\x0B') END AS o_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.high'), e' \t\n\r\f\x0B') END AS h_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.low'), e' \t\n\r\f\x0B') END AS l_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.close'), e' \t\n\r\f\x0B') END AS c_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.volume'), e' \t\n\r\f\x0B') END AS v_t
  FROM t
)
SELECT topic, "partition", "offset", symbol, timestamp_text,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(o_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(o_t AS DOUBLE) ELSE 0.0 END) END AS open,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(h_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(h_t AS DOUBLE) ELSE 0.0 END) END AS high,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(l_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(l_t AS DOUBLE) ELSE 0.0 END) END AS low,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(c_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(c_t AS DOUBLE) ELSE 0.0 END) END AS close,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(v_t, '[+-]?\d+') THEN coalesce(TRY_CAST(v_t AS BIGINT), 0)
                                WHEN regexp_full_match(v_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN coalesce(TRY_CAST(trunc(CAST(v_t AS DOUBLE)) AS BIGINT), 0)
                                ELSE 0 END) END AS volume,
  arrived_at, is_valid
FROM f
