"""What streams carry from one trigger to the next, kept as tables.

Each micro-batch is worked on by the same operators as a stored table, together with the state that the trigger
before it left: open batches, last statistics, and the offsets seen so far. So a symbol with very many records in a
trigger is spread over tasks like in the table jobs, and no Python runs in them. The state of each trigger
lies in a folder of its own next to the checkpoint's offsets. A micro-batch that runs again after a failure starts
from the same state and writes the same results and the same next state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsignals.functions.signals import DEFAULT_THRESHOLD, delta_percentage, position
from barsignals.operators.advice import statistic_of
from barsignals.operators.batches import ARRIVAL, BATCH_SIZE, bar_inputs, stats_inputs, summarise
from barsignals.operators.sequence import arrival_chunk, number_in_order
from barsignals.sources.topics import TOPIC_SCHEMA

SEEN = "topic string, partition int, first bigint, last bigint"
BAR = ["rank", "timestamp_text", "open", "high", "low", "close", "volume"]
OPEN = ("symbol string, batch_id bigint, n_bars bigint, bars array<struct<rank: bigint, timestamp_text: string, "
        "open: double, high: double, low: double, close: double, volume: bigint>>")
PRICES = ["open", "high", "low", "close"]
WEEKS = ("symbol string, window_start date, n_bars bigint, open double, high double, low double, close double, "
         "volume decimal(38,0), last struct<arrival: struct<arrived_at: timestamp, topic: string, partition: int, offset: bigint>, "
         "timestamp_text: string, close: double>, newest date")
LAST = "symbol string, place bigint, statistic double"
LATEST = ("topic string, symbol string, last_timestamp string, mean_high double, mean_low double, mean_open double, mean_close double, "
          "mean_volume double, last_close double, arrived_at timestamp, partition int, offset bigint")

# Offsets are joined into ranges within blocks of this many first, so that no partition's offsets pass through one task.
OFFSET_BLOCK = 100_000
# Offsets in a block by which a record finds the ranges that may hold it.
LOOKUP_BLOCK = 1_000


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """A table of no rows that Spark knows to be empty when it plans, so that no Python worker starts to make it."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def state_before(spark: SparkSession, folder: str, epoch: int, schema: str) -> DataFrame:
    """The state that the trigger before `epoch` stored in `folder`; none before the first."""
    return no_rows(spark, schema) if epoch == 0 else spark.read.schema(schema).parquet(f"{folder}/epoch={epoch - 1}")


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offset is in none of the `seen` ranges of their topic partition.

    Ranges are looked up by blocks of offsets, so a record is compared with the few of its own block, however many gaps
    a partition has.
    """
    block = lambda offset: F.floor(F.col(offset) / LOOKUP_BLOCK)
    ranges = seen.select("*", F.explode(F.sequence(block("first"), block("last"))).alias("_block"))
    ranges = ranges.groupBy("topic", "partition", "_block").agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    known = F.exists("_ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    found = records.withColumn("_block", block("offset")).join(ranges, ["topic", "partition", "_block"], "left")
    return found.where(~F.coalesce(known, F.lit(False))).select(*records.columns)


def offset_ranges(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges of `seen` with the offsets of the unseen `records` added: one for each partition when none is missing."""
    block = F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")
    offsets = records.select("topic", "partition", "offset", block)
    # Equal offsets have the same rank, so they need not be made distinct first, which would deal all of them out once more.
    run = F.col("offset") - F.dense_rank().over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    ranges = (offsets.withColumn("run", run).groupBy("topic", "partition", "block", "run")
              .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
              .select("topic", "partition", "first", "last").union(seen.select("topic", "partition", "first", "last")))
    in_order = Window.partitionBy("topic", "partition").orderBy("first")
    gap = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(False)).cast("int")
    ranges = ranges.withColumn("gap", gap).withColumn("range", F.sum("gap").over(in_order))
    return (ranges.groupBy("topic", "partition", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("topic", "partition", "first", "last"))


def arrivals_around(records: DataFrame, folder: str, epoch: int, window_seconds: int) -> DataFrame:
    """The records stored in `folder` before `epoch` that arrived in the time span of `records` or the window before it."""
    spark = records.sparkSession
    if epoch == 0:
        return no_rows(spark, TOPIC_SCHEMA)
    first, last = records.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    if first is None:
        return no_rows(spark, TOPIC_SCHEMA)
    span = [F.timestamp_micros(F.lit(at).cast("bigint")) for at in (first - window_seconds * 1_000_000, last)]
    stored = spark.read.schema(f"{TOPIC_SCHEMA}, epoch bigint").option("basePath", folder).parquet(f"{folder}/epoch=*")
    return stored.where((F.col("epoch") < epoch) & F.col("timestamp").between(*span)).drop("epoch")


def without_resends(records: DataFrame, earlier: DataFrame, window_seconds: int) -> DataFrame:
    """The `records` of which no copy (same topic, key and value) arrived up to `window_seconds` before, here or in `earlier`.

    Time is cut into slots as long as the window. A record is looked up in its own slot and the next one, where it may
    precede a copy, so a message with very many copies is spread over the slots.
    """
    columns = ["topic", "key", "value", "partition", "offset", "timestamp"]
    slot = arrival_chunk("timestamp", window_seconds)
    known = records.select(*columns, F.lit(True).alias("_new")).union(earlier.select(*columns, F.lit(False)))
    known = known.select("*", F.posexplode(F.array(slot, slot + 1)).alias("_next", "_slot"))
    in_order = Window.partitionBy("topic", "key", "value", "_slot").orderBy("timestamp", "partition", "offset")
    since = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_order))
    first = F.col("_since").isNull() | (F.col("_since") > window_seconds * 1_000_000)
    return known.withColumn("_since", since).where(F.col("_new") & (F.col("_next") == 0) & first).select(*columns)


def in_batches(rows: DataFrame, size: int) -> DataFrame:
    """Summaries of numbered bars in batches of `size`, with their `bars` where a batch isn't full yet."""
    bars = F.collect_list(F.struct(*BAR)).alias("bars")
    found = summarise(bar_inputs(rows), size, extra=(bars,))
    return found.withColumn("bars", F.when(F.col("n_bars") < size, F.col("bars")).otherwise(F.array().cast(found.schema["bars"].dataType)))


def waiting_bars(open_batches: DataFrame) -> DataFrame:
    """The bars of batches that aren't full, with their places among all of their symbol's."""
    return open_batches.select("symbol", F.explode("bars").alias("bar")).select("symbol", *[f"bar.{c}" for c in BAR])


def next_batches(bars: DataFrame, open_batches: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """The batches that a trigger's valid `bars`, each given once, fill or open, going on from `open_batches`."""
    rows = number_in_order(bars, ["symbol"], ARRIVAL, arrival_chunk("arrived_at"), "rank")
    before = open_batches.select("symbol", (F.col("batch_id") * size + F.col("n_bars")).alias("_before"))
    rows = rows.join(before, "symbol", "left").withColumn("rank", F.col("rank") + F.coalesce("_before", F.lit(0)))
    return in_batches(rows.select("symbol", *BAR).union(waiting_bars(open_batches)), size)


def last_batches(open_batches: DataFrame, batches: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """The next state: each symbol's last batch, with its bars if more can join it."""
    columns = ["batch_id", "n_bars", "bars"]
    known = open_batches.select("symbol", *columns).union(batches.select("symbol", *columns))
    last = known.groupBy("symbol").agg(F.max_by(F.struct(*columns), F.col("batch_id") * size + F.col("n_bars")).alias("last"))
    return last.select("symbol", "last.*")


def next_polls(stats: DataFrame, last: DataFrame, per_trigger: bool) -> DataFrame:
    """One poll for each of a trigger's stats messages, each given once, or one for all of a symbol's, with `place` and `statistic`."""
    rows = number_in_order(stats, ["symbol"], ARRIVAL, arrival_chunk("arrived_at"), "rank")
    polls = summarise(stats_inputs(rows), F.lit((1 << 62) if per_trigger else 1), output="place").withColumnRenamed("n_bars", "n_records")
    before = last.select("symbol", (F.col("place") + 1).alias("_before"))
    polls = polls.join(before, "symbol", "left").withColumn("place", F.col("place") + F.coalesce("_before", F.lit(0)))
    return polls.drop("_before").withColumn("statistic", statistic_of(""))


def with_advice(rows: DataFrame, last: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Signals of a trigger's `rows`, each compared with its symbol's at the `place` before, which may be in `last`."""
    known = rows.select("symbol", "place", "statistic").union(last.select("symbol", "place", "statistic"))
    before = known.select("symbol", (F.col("place") + 1).alias("place"), F.col("statistic").alias("previous"))
    rows = rows.join(before, ["symbol", "place"], "left").withColumn("previous", F.coalesce("previous", F.lit(0.0)))
    rows = rows.withColumn("delta_percentage", delta_percentage(F.col("statistic"), F.col("previous"), F.col("mean_volume")))
    return rows.withColumn("position", position(F.col("delta_percentage"), threshold))


def last_statistics(last: DataFrame, rows: DataFrame) -> DataFrame:
    """The next state: each symbol's last `place` and its `statistic`."""
    known = last.select("symbol", "place", "statistic").union(rows.select("symbol", "place", "statistic"))
    newest = known.groupBy("symbol").agg(F.max(F.struct("place", "statistic")).alias("last"))
    return newest.select("symbol", "last.*")


def added_weeks(weeks: DataFrame) -> DataFrame:
    """Sums of the same symbol and week added up."""
    sums = [F.sum(c).cast("decimal(38,0)" if c == "volume" else weeks.schema[c].dataType).alias(c) for c in ("n_bars", *PRICES, "volume")]
    return weeks.groupBy("symbol", "window_start").agg(*sums, F.max("last").alias("last"), F.max("newest").alias("newest"))


def week_sums(bars: DataFrame) -> DataFrame:
    """Counts and sums of dated bars per symbol and week, with the last one to arrive and the newest date."""
    last = F.struct(F.struct(*ARRIVAL).alias("arrival"), "timestamp_text", "close")
    return added_weeks(bars.select("symbol", "window_start", F.lit(1).cast("bigint").alias("n_bars"), *PRICES,
                                   F.col("volume").cast("decimal(38,0)").alias("volume"), last.alias("last"), F.col("bar_date").alias("newest")))


def week_means(weeks: DataFrame) -> DataFrame:
    """Weekly summaries from their sums; mean volume is truncated to a whole number."""
    means = [(F.col(c) / F.col("n_bars")).alias(f"mean_{c}") for c in PRICES]
    return weeks.select("symbol", "window_start", "n_bars", F.col("last.timestamp_text").alias("last_timestamp"), *means,
                        F.expr("volume div n_bars").cast("double").alias("mean_volume"), F.col("last.close").alias("last_close"))


def next_weeks(bars: DataFrame, open_weeks: DataFrame, delay_days: int) -> DataFrame:
    """`open_weeks` with a trigger's dated `bars` added, and whether each week is `closed` now.

    A week closes when its symbol has a bar `delay_days` after its end. Bars of weeks that closed before are dropped.
    """
    end = F.date_add("window_start", 7 + delay_days)
    newest = open_weeks.groupBy("symbol").agg(F.max("newest").alias("_newest"))
    in_time = bars.join(newest, "symbol", "left").where(F.col("_newest").isNull() | (end > F.col("_newest")))
    weeks = added_weeks(week_sums(in_time).unionByName(open_weeks))
    now = weeks.groupBy("symbol").agg(F.max("newest").alias("_now"))
    weeks = weeks.join(now, "symbol").withColumn("newest", F.col("_now")).drop("_now")
    return weeks.withColumn("closed", end <= F.col("newest"))
