-- Per CSV line: symbol, fields, lenient and strict dates, number check, and which ingest keeps it (DuckDB).
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.[cC][sS][vV]$', '') AS symbol,
         regexp_replace(line, ',+$', '') AS stripped
  FROM quote_lines
), f AS (
  SELECT *, CASE WHEN length(line) > 0 AND stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS fields
  FROM l
), c AS (
  SELECT *, len(fields) AS n_fields,
         regexp_extract(fields[1], '^(\d{1,4})-(\d{1,2})-(\d{1,2})(\D|$)', ['y', 'm', 'd']) AS ymd
  FROM f
), d AS (
  SELECT *,
         CASE WHEN ymd.y <> '' THEN CAST(make_date(TRY_CAST(ymd.y AS INT), 1, 1) + to_months(TRY_CAST(ymd.m AS INT) - 1)
                                         + to_days(TRY_CAST(ymd.d AS INT) - 1) AS DATE) END AS trade_date,
         CASE WHEN regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(fields[1], '%Y-%m-%d') AS DATE) END AS strict_date,
         n_fields = 7 AND coalesce(list_bool_and(list_transform(fields[2:7], lambda x: regexp_full_match(
             regexp_replace(x, '^[ \t\n\x{0B}\f\r]+|[ \t\n\x{0B}\f\r]+$', '', 'g'),
             '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))), false) AS numbers_ok
  FROM c
), k AS (
  SELECT *, n_fields = 7 AND trade_date IS NOT NULL AS kept FROM d
), s AS (
  SELECT *, kept AND strict_date IS NOT NULL AND numbers_ok AS kept_strict FROM k
)
SELECT *, CASE WHEN kept_strict THEN NULL WHEN NOT (n_fields = 7) THEN 'field_count'
               WHEN trade_date IS NULL OR strict_date IS NULL THEN 'date' ELSE 'number' END AS reason
FROM s
