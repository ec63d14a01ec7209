"""Ordered numbering that stays parallel under key skew.

Batching "every five arrivals of a symbol" needs each record's position in
its symbol's arrival sequence. A window partitioned by symbol alone would put
a hot symbol (one may hold a third of all rows) into a single task. Instead:

1. Split each key's sequence into chunks by a column that is monotone in the
   sort order (the arrival minute by default), and number rows inside each
   (key, chunk) with a window. The hot key is now spread over many tasks.
2. Count rows per (key, chunk) - the window output is already clustered by
   (key, chunk), so this aggregate needs no new shuffle.
3. Turn the counts into each chunk's starting position with a running sum.
   That table has one row per (key, chunk), bounded by the time span, not by
   the data volume.
4. Join the starts back on (key, chunk). The big side is already partitioned
   on those columns; adaptive execution broadcasts the starts when small.

Rows in one chunk are bounded by a key's arrival rate times the chunk width,
not by its total volume. Exact copies (equal in every order column) share a
chunk, so when copies are to be dropped they are collapsed first, by an
aggregate that combines on the map side: a large group of copies leaves each
map task as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an arrival chunk. Rows per chunk are bounded by a key's arrival
# rate times this width; chunks per key by the time span divided by it.
CHUNK_SECONDS = 60


def arrival_chunk(ts: str | Column = "arrived_at", seconds: int = CHUNK_SECONDS) -> Column:
    """Chunk id of an arrival timestamp: whole `seconds`-wide slots since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | tuple[str, str]], chunk: Column,
                    output: str = "rank", drop_copies: bool = False) -> DataFrame:
    """Add `output`, each row's 0-based position among its key's rows in `order`.

    `order` names columns, each ascending or given as `(name, "desc")`.
    `chunk` must never decrease along `order` within a key. With
    `drop_copies`, rows equal in every column are one row. That needs all
    columns in both branches, the rows and the sizes of their chunks, so both
    read the same shuffle and the input is read and parsed once.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if drop_copies:
        df = df.distinct()
    packed = df.select(*keys, chunk.alias("_chunk"), F.struct(*payload).alias("_p"))
    sort_cols = []
    for o in order:
        name, direction = (o, "asc") if isinstance(o, str) else o
        c = F.col(f"_p.{name}")
        sort_cols.append(c.desc() if direction == "desc" else c)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*sort_cols)
    local = packed.withColumn("_local", F.row_number().over(w) - 1)
    sizes = local.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = _join_null_safe(local, starts, [*keys, "_chunk"])
    return numbered.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in payload],
                           (F.col("_start") + F.col("_local")).cast("bigint").alias(output))


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner equi-join on `on` where a null key matches a null key; `on` columns appear once.

    Spark plans `<=>` keys as an ordinary hash-partitioned equi-join.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in on]
    rest = [c for c in right.columns if c not in on]
    return l.join(r, cond, "inner").select("_l.*", *[F.col(f"_r.{c}") for c in rest])


def running_sum(df: DataFrame, keys: Sequence[str], index: str, value: str, output: str,
                block: int = 1024) -> DataFrame:
    """Inclusive running sum of `value` over a dense integer `index` per key.

    Works in blocks of `block` consecutive indices: a window inside each
    (key, block) and a running sum over block totals, which has one row per
    block. A hot key is spread over its blocks.
    """
    keys = list(keys)
    blocked = df.withColumn("_block", F.floor(F.col(index) / F.lit(block)).cast("bigint"))
    inner = Window.partitionBy(*keys, "_block").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    blocked = blocked.withColumn("_inblock", F.sum(value).over(inner))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carry"))
    return (_join_null_safe(blocked, offsets, [*keys, "_block"])
            .withColumn(output, F.col("_carry") + F.col("_inblock"))
            .drop("_block", "_inblock", "_carry"))
