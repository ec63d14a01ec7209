"""Feed hygiene: resends, replays, late arrivals, bad numbers, key spellings, skew and activity.

Every report is a keyed aggregate with map-side partial aggregation, so a
record copied many times, or a symbol holding a large share of the feed, is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.text import lenient_date, trim_space
from barsignals.operators.decode import decode_prices, decode_stats
from barsignals.operators.sequence import arrival_chunk
from barsignals.sources.topics import by_pattern, distinct_records

ARRIVAL = ["arrived_at", "topic", "partition", "offset"]


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def price_resends(records: DataFrame) -> DataFrame:
    """Groups of records with the same topic, key and value bytes, seen more than once."""
    r = distinct_records(records.where(F.col("key").isNotNull() & F.col("value").isNotNull()))
    g = r.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
    return g.where(F.col("copies") > 1).select(
        "topic", F.col("key").cast("string").alias("symbol"), F.col("value").cast("string").alias("value"),
        "copies", "first_arrival", "last_arrival",
        _seconds_between(F.col("last_arrival"), F.col("first_arrival")).alias("span_seconds"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One record per distinct (topic, key, value): the first to arrive, with the group's size.

    Null keys equal null keys and null values equal null values. Running it on
    its own output changes nothing.
    """
    r = distinct_records(records)
    first = F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset"))
    g = r.groupBy("topic", "key", "value").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return g.select("topic", F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
                    F.col("key").cast("string").alias("symbol"), F.col("f.timestamp").alias("timestamp"), "copies")


def dated_prices(records: DataFrame, pattern: str | None = "prices") -> DataFrame:
    """Valid, distinct price records of the matched topics with their lenient `bar_date`."""
    if pattern is not None:
        records = by_pattern(records, pattern)
    return decode_prices(records).where("is_valid").withColumn("bar_date", lenient_date(F.col("timestamp_text")))


def late_prices(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Records that arrive after an earlier-arriving record of the symbol with a later bar date.

    `newest_before` is the running maximum of bar dates over earlier arrivals.
    It is computed per (symbol, arrival minute) with a window, plus the
    maximum over all earlier minutes from a running maximum over the
    per-minute table, which has one row per minute with arrivals.
    """
    d = dated_prices(records, pattern).where(F.col("bar_date").isNotNull())
    d = d.withColumn("_chunk", arrival_chunk("arrived_at"))
    inner = (Window.partitionBy("symbol", "_chunk").orderBy(*ARRIVAL)
             .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_inner_max", F.max("bar_date").over(inner))
    chunks = d.groupBy("symbol", "_chunk").agg(F.max("bar_date").alias("_chunk_max"))
    before = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("symbol", "_chunk", F.max("_chunk_max").over(before).alias("_prior_max"))
    d = d.join(chunks, ["symbol", "_chunk"])
    newest = F.greatest(F.col("_inner_max"), F.col("_prior_max"))
    return (d.withColumn("newest_before", newest)
            .where(F.col("newest_before") > F.col("bar_date"))
            .select("topic", "partition", "offset", "symbol", "bar_date", "newest_before",
                    F.datediff("newest_before", "bar_date").alias("days_behind"), "arrived_at"))


def bar_sanity(records: DataFrame) -> DataFrame:
    """Valid bars failing at least one sanity check, with a flag per check.

    The numbers are a generated column, so that each is read from its text once and not for every comparison.
    """
    numbers = F.struct("open", "high", "low", "close", "volume")
    d = decode_prices(records).where("is_valid").select("topic", "partition", "offset", "symbol", F.inline(F.array(numbers)))
    h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    checks = {
        "high_below_low": h < lo,
        "open_outside": (o < lo) | (o > h),
        "close_outside": (c < lo) | (c > h),
        "non_positive": (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0),
        "negative_volume": F.col("volume") < 0,
    }
    flagged = d.select("topic", "partition", "offset", "symbol", *[v.alias(k) for k, v in checks.items()])
    any_fails = None
    for k in checks:
        any_fails = F.col(k) if any_fails is None else (any_fails | F.col(k))
    return flagged.where(any_fails)


def key_variants(price_records: DataFrame, stat_records: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower case) that more than one distinct key spells."""
    def counts(r: DataFrame) -> DataFrame:
        return (distinct_records(r.where(F.col("key").isNotNull()))
                .groupBy(F.col("key").cast("string").alias("k")).agg(F.count(F.lit(1)).alias("n")))

    per_key = counts(price_records).unionByName(counts(stat_records)).groupBy("k").agg(F.sum("n").alias("n"))
    g = per_key.groupBy(F.lower(trim_space(F.col("k"))).alias("normal")).agg(
        F.sort_array(F.collect_list("k")).alias("variants"), F.sum("n").alias("records"))
    return g.where(F.size("variants") > 1)


def repeated_bar_dates(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Symbol and bar text pairs that arrive more than once, and how many distinct bars they carry."""
    d = decode_prices(by_pattern(records, pattern)).where("is_valid").where(F.col("timestamp_text").isNotNull())
    g = d.groupBy("symbol", F.col("timestamp_text").alias("bar_text")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("open", "high", "low", "close", "volume")).alias("distinct_bars"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))
    return g.where(F.col("copies") > 1)


def _activity(decoded: DataFrame, source: str) -> DataFrame:
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_records"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("partition").alias("partitions"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival")).select(F.lit(source).alias("source"), "*")


def topic_activity(price_records: DataFrame, stat_records: DataFrame) -> DataFrame:
    """Per table and topic: records, valid records, symbols, partitions and arrival span."""
    return _activity(decode_prices(price_records), "price_records").unionByName(
        _activity(decode_stats(stat_records), "stat_records"))


def _skew(records: DataFrame, source: str) -> DataFrame:
    per_key = (distinct_records(records)
               .groupBy("topic", "partition", F.col("key").cast("string").alias("k"))
               .agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.when(F.col("k").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("k").alias("k"))))
    g = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count("k").alias("keys"),
        top.alias("top"))
    return g.select(F.lit(source).alias("source"), "topic", "partition", "records", "null_keys", "keys",
                    F.col("top.k").alias("top_key"), (-F.col("top.neg") / F.col("records")).alias("top_share"))


def partition_skew(price_records: DataFrame, stat_records: DataFrame) -> DataFrame:
    """Per table, topic and partition: records, null keys, distinct keys and the busiest key's share."""
    return _skew(price_records, "price_records").unionByName(_skew(stat_records, "stat_records"))


def producer_runs(records: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Replay runs per topic and symbol: arrivals at most `gap_seconds` apart form one run.

    Arrivals are first rolled up per (topic, symbol, slot) with slots
    `gap_seconds` wide. Two arrivals in one slot are less than the gap apart,
    so a run can only start at a slot's first arrival: where the previous
    non-empty slot ended more than the gap earlier. Runs are then numbered on
    the slot table (one row per slot with arrivals) and the slot roll-ups are
    combined per run. No step gathers a symbol's arrivals in one task.
    """
    r = distinct_records(records.where(F.col("key").isNotNull()))
    r = decode_prices(r, dedupe=False).withColumn("bar_date", F.when(F.col("is_valid"),
                                                                     lenient_date(F.col("timestamp_text"))))
    slots = (r.withColumn("_slot", arrival_chunk("arrived_at", gap_seconds))
             .groupBy("topic", "symbol", "_slot")
             .agg(F.min("arrived_at").alias("_start"), F.max("arrived_at").alias("_end"),
                  F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("is_valid"), 1)).alias("_valid"),
                  F.min("bar_date").alias("_first_bar"), F.max("bar_date").alias("_last_bar")))
    w = Window.partitionBy("topic", "symbol").orderBy("_slot")
    gap = F.unix_micros(F.col("_start")) - F.unix_micros(F.lag("_end").over(w))
    slots = slots.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    slots = slots.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (slots.groupBy("topic", "symbol", "_run")
            .agg(F.min("_start").alias("run_start"), F.max("_end").alias("run_end"),
                 F.sum("_n").alias("records"), F.sum("_valid").alias("valid_records"),
                 F.min("_first_bar").alias("first_bar_date"), F.max("_last_bar").alias("last_bar_date"))
            .drop("_run"))
