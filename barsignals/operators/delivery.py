"""Checking that summaries of price batches arrive downstream, and how soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.operators.bars import window_summary
from barsignals.operators.decode import decode_prices, decode_stats
from barsignals.operators.sequence import number_in_order
from barsignals.sources.topics import by_pattern

NUMBERS = ["mean_high", "mean_low", "mean_open", "mean_close", "mean_volume", "last_close"]
# Numbers that differ by no more than this share of their size are the same.
TOLERANCE = 1e-9


def _bars(price_records: DataFrame, pattern: str) -> DataFrame:
    return decode_prices(by_pattern(price_records, pattern)).where("is_valid")


def signal_latency(price_records: DataFrame, summary_records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per symbol: seconds from the arrival of a batch's last bar to that of its first stats message.

    A message's last bar is the latest one to arrive before it with the symbol and timestamp text that
    the message names. Messages without one count as unmatched. The 95th percentile is exact: latencies
    are numbered in order, a second at a time, so no task holds all of a symbol.
    """
    sent = decode_stats(summary_records).where("is_valid").select(
        "symbol", F.col("last_timestamp").alias("text"), "arrived_at", F.lit(1).alias("is_message"))
    bars = _bars(price_records, pattern).where(F.col("timestamp_text").isNotNull()).select(
        "symbol", F.col("timestamp_text").alias("text"), "arrived_at", F.lit(0).alias("is_message")).distinct()
    so_far = Window.partitionBy("symbol", "text").orderBy("arrived_at", "is_message").rowsBetween(Window.unboundedPreceding, 0)
    last_bar = F.max(F.when(F.col("is_message") == 0, F.col("arrived_at"))).over(so_far)
    named = sent.unionByName(bars).withColumn("last_bar", last_bar).where(F.col("is_message") == 1)
    batches = named.groupBy("symbol", "text", "last_bar").agg(F.min("arrived_at").alias("first"), F.count(F.lit(1)).alias("messages"))
    seconds = (F.unix_micros("first") - F.unix_micros("last_bar")) / F.lit(1_000_000.0)
    batches = batches.select("symbol", "messages", seconds.alias("seconds"))
    totals = batches.groupBy("symbol").agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("seconds").isNull(), F.col("messages"))), F.lit(0)).alias("unmatched"),
        F.count("seconds").alias("batches"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))
    ranked = number_in_order(batches.where(F.col("seconds").isNotNull()), ["symbol"], ["seconds"], F.floor("seconds"), "rank")
    enough = (F.col("rank") + 1) * 100 >= F.col("batches") * 95
    p95 = (ranked.select("symbol", "seconds", "rank").join(totals.select("symbol", "batches"), "symbol")
           .where(enough).groupBy("symbol").agg(F.min("seconds").alias("p95_seconds")))
    return totals.join(p95, "symbol", "left").select(
        "symbol", "messages", "unmatched", "batches", "mean_seconds", "p95_seconds", "max_seconds")


def _digits(number: Column) -> Column:
    return F.format_string("%.6e", number)


def lost_stats(price_records: DataFrame, summary_records: DataFrame, pattern: str = "prices", seconds: int = 10) -> DataFrame:
    """Batches of `seconds` of arrivals that no stats message confirms: none names them (`missing`), or its numbers differ (`wrong`).

    A message names a batch by symbol and last timestamp text and comes after its last bar. To confirm
    one it must also carry the same numbers. Both are looked up by the first digits of the last close, so batches
    without a timestamp text aren't compared with all such messages.
    """
    width = seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("arrived_at") / F.lit(width)) * F.lit(width))
    batches = window_summary(_bars(price_records, pattern).withColumn("batch_start", start), ["symbol", "batch_start"])
    sent = decode_stats(summary_records).where("is_valid").select("symbol", "last_timestamp", "arrived_at", *NUMBERS)

    around = [F.col("last_close") * F.lit(1 + sign * 2 * TOLERANCE) for sign in (-1, 1)]
    s = sent.withColumn("digits", F.explode(F.array_distinct(F.array(*map(_digits, around))))).alias("s")
    b = batches.withColumn("digits", _digits(F.col("last_close"))).alias("b")
    same = [F.abs(F.col(f"s.{c}") - F.col(f"b.{c}")) <= F.abs(F.col(f"b.{c}")) * TOLERANCE for c in NUMBERS]
    names = [F.col("s.symbol") == F.col("b.symbol"), F.col("s.last_timestamp").eqNullSafe(F.col("b.last_timestamp"))]
    lost = b.join(s, [*names, F.col("s.digits") == F.col("b.digits"), F.col("s.arrived_at") >= F.col("b.last_arrival"), *same],
                  "left_anti").drop("digits").alias("b")
    newest = sent.groupBy("symbol", "last_timestamp").agg(F.max("arrived_at").alias("newest")).alias("s")
    named = F.coalesce(F.col("s.newest") >= F.col("b.last_arrival"), F.lit(False))
    return lost.join(newest, names, "left").select(
        "b.symbol", "b.batch_start", F.when(named, "wrong").otherwise("missing").alias("problem"), "b.n_bars", "b.last_timestamp",
        *[f"b.{c}" for c in NUMBERS])
