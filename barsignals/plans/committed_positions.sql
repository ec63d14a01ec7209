-- Current committed offset per group, topic and partition from the commit log (DuckDB).
WITH c AS (SELECT DISTINCT * FROM committed_offsets),
o AS (
  SELECT *, "offset" < lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, "offset") AS back FROM c
)
SELECT group_id, topic, "partition",
       arg_max("offset", (committed_at, "offset")) AS "offset",
       max(committed_at) AS committed_at,
       arg_max_null(metadata, (committed_at, "offset")) AS metadata,
       count(*) AS commits, coalesce(bool_or(back), false) AS went_back
FROM o GROUP BY group_id, topic, "partition"
