"""Fixed-memory summaries of topics: distinct symbols, heavy symbols, volume quantiles.

`approx_count_distinct` (HyperLogLog++) and `percentile_approx` (a
Greenwald-Khanna style summary) keep a bounded buffer per group whatever
the group's size, and both merge partial buffers across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.operators.decode import decode_prices
from barsignals.sources.topics import distinct_records

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_symbols(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per topic: an estimate of the distinct key texts and the exact record count."""
    r = distinct_records(records)
    return r.groupBy("topic").agg(
        F.approx_count_distinct(F.col("key").cast("string"), rsd).cast("double").alias("approx_symbols"),
        F.count(F.lit(1)).alias("records"))


def heavy_symbols(records: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Per topic: symbols holding at least `share` of its records, with their record counts.

    Counting is a keyed aggregate combined map-side, so the counts are exact
    (well within the error a sketch would allow) and the heaviest symbol
    never gathers in one task.
    """
    r = distinct_records(records)
    per_symbol = (r.where(F.col("key").isNotNull())
                  .groupBy("topic", F.col("key").cast("string").alias("symbol"))
                  .agg(F.count(F.lit(1)).alias("approx_records")))
    totals = r.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    return (per_symbol.join(totals, "topic")
            .where(F.col("approx_records") >= F.col("_n") * F.lit(share))
            .select("topic", "symbol", "approx_records"))


def volume_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per topic: the exact count of valid bars and approximate median and 99th percentile of volume."""
    d = decode_prices(records).where("is_valid")
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    return (d.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("topic", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p99")))
