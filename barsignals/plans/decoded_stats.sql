-- Decoded stats records (DuckDB): one row per (topic, partition, offset) with validity and typed fields.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM stat_records
), t AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrived_at, decode(key) AS symbol, decode(value) AS v,
         CASE WHEN key IS NULL OR value IS NULL OR NOT json_valid(decode(value)) THEN false
              WHEN json_type(decode(value)) <> 'OBJECT' THEN false
              ELSE list_has_all(json_keys(decode(value)),
                                ['lastTimestamp','meanHigh','meanLow','meanOpen','meanClose','meanVolume','lastClose']) END AS is_valid
  FROM r
), f AS (
  SELECT *,
    CASE WHEN is_valid THEN json_extract_string(v, '$.lastTimestamp') END AS last_timestamp,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.meanHigh'), e' \t\n\r\f\x0B') END AS h_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.meanLow'), e' \t\n\r\f\x0B') END AS l_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.meanOpen'), e' \t\n\r\f\x0B') END AS o_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.meanClose'), e' \t\n\r\f\x0B') END AS c_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.meanVolume'), e' \t\n\r\f\x0B') END AS v_t,
    CASE WHEN is_valid THEN trim(json_extract_string(v, '$.lastClose'), e' \t\n\r\f\x0B') END AS lc_t
  FROM t
)
SELECT topic, "partition", "offset", symbol, last_timestamp,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(h_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(h_t AS DOUBLE) ELSE 0.0 END) END AS mean_high,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(l_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(l_t AS DOUBLE) ELSE 0.0 END) END AS mean_low,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(o_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(o_t AS DOUBLE) ELSE 0.0 END) END AS mean_open,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(c_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(c_t AS DOUBLE) ELSE 0.0 END) END AS mean_close,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(v_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(v_t AS DOUBLE) ELSE 0.0 END) END AS mean_volume,
  CASE WHEN is_valid THEN (CASE WHEN regexp_full_match(lc_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(lc_t AS DOUBLE) ELSE 0.0 END) END AS last_close,
  arrived_at, is_valid
FROM f
