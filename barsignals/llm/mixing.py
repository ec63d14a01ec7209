"""Mixing sources in given proportions by weighted fair queueing.

Each source queues its documents in a shuffled order. A document's virtual finish time is the number
of its source's words up to its end, divided by the source's share. Served in the order of these
times, every source advances at the pace of its share at any moment, and the mix ends where the
whole budget is spent, which is at virtual time 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts, for each shuffle partition, into which each source's queue is cut, so that no source is summed up in one task.
PARTS = 16


def with_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """`sources` (one row each) with a column `weight`: `weights` in turn by code point, null last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(turn, (nth % len(weights) + 1).cast("int")))


def with_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`sources` (`source`, `source_size`, `weight`) with the words `target` that each gives to the mix.

    Together they give `share` times all sizes, by weight. None gives over `most` times its size;
    what it can't give is shared again by weight. Sources fill up in the order of size over weight,
    and the highest level that their order allows is the one that all others reach.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = sources.withColumn("level", (budget - full) / rest)
    return levels.withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight"))).drop("level")


def mix(queue: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """`queue` with each row's place in the mix.

    Needs `doc_id`, `source` and `size` (words, a long); other columns are carried along. Adds
    `source_size`, `target`, and `served`: an array with, for each time that the mix comes to the
    document, its virtual `finish` time and the `words` it takes. A source that gives more than it
    has starts over, so a document can come up to `most` times. One that the end of the budget
    cuts gives its first words only, so each source's words come to its target, rounded down.
    Sizes of 0 are never served. A null source is a source of its own. The order is drawn from
    `doc_id` and `seed`, so reruns agree, also with other numbers of partitions; rows that repeat a `doc_id`
    follow each other.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    # The draw's first bits name the part, so parts follow each other in the order of the draw.
    bits = (PARTS * int(queue.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    part = F.shiftright(draw, 64 - bits).alias("part")
    placed = queue.select(F.struct(*(F.col(f"`{c}`") for c in queue.columns)).alias("row"),
                          F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                          part, draw.alias("draw"), "size")
    drawn = queue.select("source", "size", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                         part)
    parts = drawn.groupBy("key", "part").agg(F.first("source").alias("source"), F.sum("size").alias("part_size"))
    sources = parts.groupBy("key").agg(F.first("source").alias("source"), F.sum("part_size").alias("source_size"))
    sources = with_targets(with_weights(sources, weights), share, most)
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("key", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("earlier"))
    parts = parts.join(sources.select("key", "source_size", "target"), "key")
    inside = Window.partitionBy("key", "part").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("end", F.sum("size").over(inside)).join(parts, ["key", "part"])
    end = F.col("earlier") + F.col("end")

    def served(turn: Column) -> Column:
        until = end + turn * F.col("source_size")
        words = F.least(F.col("size"), F.floor("target").cast("long") - until + F.col("size"))
        return F.struct((until / F.col("target")).alias("finish"), words.alias("words"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), served)
    return ends.select("row.*", "source_size", "target", F.filter(turns, lambda x: x["words"] > 0).alias("served"))


def first_words(text: Column, n: Column) -> Column:
    """`text` up to the end of its `n`th word."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, F.lit(1), n.cast("int")), "")
