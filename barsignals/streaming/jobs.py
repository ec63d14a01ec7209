"""Streaming jobs: read a topic (files or Kafka), keep state, write an idempotent log, read results.

Every job takes a streaming DataFrame of topic records (or CSV lines), a
sink folder and a checkpoint folder. `run` drives a query with a trigger
(`availableNow` by default, so a replay or backlog is processed to the end
and the query stops), and restarting with the same checkpoint resumes from
the stored offsets and state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators import decode, ingest
from barsignals.operators.advice import SIGNAL_COLUMNS, statistic_of
from barsignals.operators.bars import latest_per_symbol, week_start
from barsignals.operators.batches import BATCH_SIZE, SUMMARY_COLUMNS
from barsignals.operators.messages import STATS_NAMES, signal_line
from barsignals.functions.text import LENIENT_DATE_PATTERN, lenient_date
from barsignals.sources.replay import turns_of, write_turns
from barsignals.sources.topics import (RECORD_ID, TOPIC_SCHEMA, TOPIC_SCHEMA_COLUMNS, by_name, by_pattern, distinct_records,
                                       message_records)
from barsignals.streaming import carried
from barsignals.streaming.sinks import at_once, epoch_log, last_epoch, latest_versions, read_log

# Parsing a message costs far more than reading it, so a trigger's rows are worth a task from fewer bytes on than Spark's 1 MB.
TRIGGER_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
QUOTE_SCHEMA = "file_name string, line_no bigint, line string"


def read_topic_files(spark: SparkSession, path: str, files_per_trigger: int = 1,
                     schema: str = TOPIC_SCHEMA) -> DataFrame:
    """Stream topic records from Parquet files, `files_per_trigger` files per micro-batch, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger))
            .parquet(path))


def run(stream: DataFrame, checkpoint: str, *, sink: Callable | None = None, path: str | None = None,
        output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> None:
    """Run a streaming query until its trigger completes (by default: everything available now).

    What `sink` does with a micro-batch are ordinary queries in the stream's own session. Rows that they keep in memory
    take as many partitions as their size asks for there, so a small trigger isn't cut into hundreds of tasks.
    """
    def store(batch: DataFrame, epoch: int) -> None:
        for name, value in TRIGGER_CONF.items():
            batch.sparkSession.conf.set(name, value)
        sink(batch, epoch)

    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if sink is not None:
        w = w.foreachBatch(store)
    else:
        w = w.format("parquet").option("path", path)
    q = w.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def in_memory(rows: DataFrame) -> DataFrame:
    """`rows`, computed now and kept, so that steps that run side by side don't each compute them."""
    rows = rows.persist()
    rows.count()
    return rows


def run_each_once(records: DataFrame, checkpoint: str, work: Callable[[DataFrame, int], None], trigger: dict | None = None) -> None:
    """Run a streaming query that hands `work` each record once, with the epoch of its trigger.

    Rows repeated with equal topic, partition and offset, and records delivered again, are left out. The offsets seen
    are kept with the checkpoint.
    """
    state = f"{checkpoint}/carried/seen"

    def store(batch: DataFrame, epoch: int) -> None:
        seen = carried.state_before(batch.sparkSession, state, epoch, carried.SEEN)
        new = in_memory(distinct_records(carried.unseen(batch, seen)))
        at_once(batch.sparkSession, lambda: work(new, epoch), lambda: epoch_log(state)(carried.offset_ranges(seen, new), epoch))
        new.unpersist()

    run(records, checkpoint, sink=store, trigger=trigger)


def valid_bars(records: DataFrame) -> DataFrame:
    """Valid decoded price bars."""
    return decode.decode_prices(records, dedupe=False).where("is_valid")


# Summaries and signals with state

def summarise(records: DataFrame, log: str, checkpoint: str, size: int = BATCH_SIZE, pattern: str = "prices",
              trigger: dict | None = None) -> None:
    """Stats messages of each symbol's batches of `size` arrivals, published to topic `stats` in the log `log`.

    A batch is published once it is full. When the input ends, so that the query stops, batches that
    are still open are published too; a later run that fills them replaces them.
    """
    state = f"{checkpoint}/carried"

    def store(new: DataFrame, epoch: int) -> None:
        open_batches = carried.state_before(new.sparkSession, f"{state}/open", epoch, carried.OPEN)
        bars = valid_bars(new).persist()   # numbering reads them twice
        batches = in_memory(carried.next_batches(bars, open_batches, size))
        at_once(new.sparkSession,
                lambda: epoch_log(log)(_stats_records(batches.where(F.col("n_bars") == size)), 2 * epoch),
                lambda: epoch_log(f"{state}/open")(carried.last_batches(open_batches, batches, size), epoch))
        batches.unpersist()
        bars.unpersist()

    run_each_once(by_pattern(records, pattern), checkpoint, store, trigger)
    spark = records.sparkSession
    if (last := last_epoch(spark, f"{state}/open")) is not None:
        open_batches = carried.state_before(spark, f"{state}/open", last + 1, carried.OPEN)
        epoch_log(log)(_stats_records(carried.in_batches(carried.waiting_bars(open_batches), size)), 2 * last + 1)


def _stats_records(batches: DataFrame) -> DataFrame:
    """Batch summaries as keyed messages of topic `stats`, a symbol's in one file, with their columns as headers."""
    message = F.to_json(F.struct(*[F.col(c).alias(name) for name, c in STATS_NAMES]), {"ignoreNullFields": "false"})
    messages = batches.select(*SUMMARY_COLUMNS, message.alias("value")).repartition("symbol")
    return message_records(messages, "stats")


def summaries(spark: SparkSession, log: str) -> DataFrame:
    """Batch summaries from a log of stats messages: each batch's newest version."""
    newest = latest_versions(read_log(spark, log), ["key", "batch_id"])
    return newest.withColumn("symbol", F.col("key").cast("string")).select(*SUMMARY_COLUMNS)


def advise(records: DataFrame, log: str, checkpoint: str, per_trigger: bool = False, topic: str = "stats",
           trigger: dict | None = None) -> None:
    """Signals per symbol and poll from the stats topic, the previous statistic carried between triggers.

    Each poll also adds its text line to the log `<log>-lines`. Which messages each trigger delivered is kept in
    `<log>-delivered`: with `per_trigger`, they are what a symbol's poll averages.
    """
    state = f"{checkpoint}/carried"

    def store(new: DataFrame, epoch: int) -> None:
        last = carried.state_before(new.sparkSession, f"{state}/last", epoch, carried.LAST)
        stats = decode.decode_stats(new, dedupe=False).where("is_valid").persist()   # numbering reads them twice
        averaged = carried.next_polls(stats, last, per_trigger).persist()   # read twice, by each poll and the one after it
        polls = in_memory(carried.with_advice(averaged, last))
        at_once(new.sparkSession,
                lambda: epoch_log(log)(polls.withColumnRenamed("place", "poll_id"), epoch),
                lambda: epoch_log(f"{log}-lines", "text")(polls.select(signal_line().alias("line")), epoch),
                lambda: epoch_log(f"{log}-delivered")(new.select(*RECORD_ID), epoch),
                lambda: epoch_log(f"{state}/last")(carried.last_statistics(last, polls), epoch))
        polls.unpersist()
        averaged.unpersist()
        stats.unpersist()

    run_each_once(by_name(records, topic), checkpoint, store, trigger)


def signals_from_summary_log(spark: SparkSession, summary_log: str, log: str, checkpoint: str, size: int = BATCH_SIZE,
                             files_per_trigger: int = 100, trigger: dict | None = None) -> None:
    """Second stage: read the log of stats messages as a stream and signal each batch once.

    A batch that was open when the first stage's input ended is signalled as it was, and again
    only if it has grown since.
    """
    state = f"{checkpoint}/carried"
    schema = spark.read.option("basePath", summary_log).parquet(f"{summary_log}/epoch=*").schema
    stored = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger))
              .option("basePath", summary_log).parquet(f"{summary_log}/epoch=*"))

    def store(batch: DataFrame, epoch: int) -> None:
        last = carried.state_before(batch.sparkSession, f"{state}/last", epoch, carried.LAST)
        done = last.select("symbol", F.col("place").alias("_done"))
        # What a signal needs of a message: its text and single means would only travel along.
        needed = batch.select("key", "batch_id", "n_bars", "last_timestamp", "last_close", "mean_volume", statistic_of("").alias("statistic"), "epoch")
        batches = latest_versions(needed, ["key", "batch_id"]).withColumn("symbol", F.col("key").cast("string"))
        batches = batches.join(done, "symbol", "left").where(F.col("batch_id") > F.coalesce("_done", F.lit(-1)))
        # Read twice, by each batch and the one after it.
        batches = in_memory(batches.withColumn("place", F.col("batch_id")).drop("key", "_done"))
        at_once(batch.sparkSession,
                lambda: epoch_log(log)(carried.with_advice(batches, last).select(*SIGNAL_COLUMNS), epoch),
                lambda: epoch_log(f"{state}/last")(carried.last_statistics(last, batches.where(F.col("n_bars") == size)), epoch))
        batches.unpersist()

    run(stored, checkpoint, sink=store, trigger=trigger)


def dedupe_resends(records: DataFrame, log: str, checkpoint: str, window_seconds: int = 60,
                   trigger: dict | None = None) -> None:
    """Drop resends (a copy arrived at most `window_seconds` earlier) from the record stream.

    The arrivals of all triggers are kept with the checkpoint, and a trigger reads those of its own time span and the
    window before it. So a record that comes late is compared with the copies of its own time.
    """
    state = f"{checkpoint}/carried/arrivals"

    def store(new: DataFrame, epoch: int) -> None:
        earlier = carried.arrivals_around(new, state, epoch, window_seconds)
        kept = carried.without_resends(new, earlier, window_seconds)
        epoch_log(log)(kept.select(*RECORD_ID, F.col("key").cast("string").alias("symbol"), "timestamp"), epoch)
        epoch_log(state)(new.select(*TOPIC_SCHEMA_COLUMNS), epoch)

    run_each_once(records, checkpoint, store, trigger)


# Keyed streaming aggregates

def topic_counts(records: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Record and valid-record counts per topic, arrival hour and symbol; `topic_count_view` adds up those of all triggers."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("arrived_at") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))

    def store(new: DataFrame, epoch: int) -> None:
        d = decode.decode_prices(new, dedupe=False).withColumn("hour", hour)
        epoch_log(log)(d.groupBy("topic", "hour", "symbol").agg(
            F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("is_valid"), 1)).alias("valid_records")), epoch)

    run_each_once(records, checkpoint, store, trigger)


def topic_count_view(spark: SparkSession, log: str) -> DataFrame:
    """Counts per topic and hour of all triggers so far."""
    per_symbol = read_log(spark, log).groupBy("topic", "hour", "symbol").agg(
        F.sum("records").alias("records"), F.sum("valid_records").alias("valid_records"))
    return per_symbol.groupBy("topic", "hour").agg(
        F.sum("records").alias("records"), F.sum("valid_records").alias("valid_records"),
        F.count(F.when((F.col("valid_records") > 0) & F.col("symbol").isNotNull(), 1)).alias("symbols"))


def latest_stats(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Upsert the latest valid stats message of each topic and symbol into `table`, which `latest_stats_view` reads.

    Each trigger stores the whole table, one row per topic and symbol, in a folder of its own. A trigger that runs
    again after a failure starts from the same rows, and readers never meet a half-written table.
    """
    def upsert(batch: DataFrame, epoch: int) -> None:
        held = carried.state_before(batch.sparkSession, table, epoch, carried.LATEST)
        new = decode.decode_stats(batch, dedupe=False).where("is_valid").select(*held.columns)
        epoch_log(table)(latest_per_symbol(held.union(new)), epoch)

    run(records, checkpoint, sink=upsert, trigger=trigger)


def latest_stats_view(spark: SparkSession, table: str) -> DataFrame:
    """The rows of `table` after the last trigger; none before the first."""
    last = last_epoch(spark, table)
    return carried.state_before(spark, table, 0 if last is None else last + 1, carried.LATEST).drop("partition")


def dated_bars(records: DataFrame) -> DataFrame:
    """Valid bars with a readable `bar_date`, and the Monday of its week, `window_start`."""
    text = F.col("timestamp_text")
    # Every text of this pattern has a date. A filter on the date itself would work it out twice, and the message's validity more often.
    dated = valid_bars(records).where(text.rlike(LENIENT_DATE_PATTERN)).withColumn("bar_date", lenient_date(text))
    return dated.withColumn("window_start", week_start(F.col("bar_date")))


def weekly_stats(records: DataFrame, log: str, checkpoint: str, pattern: str = "prices", trigger: dict | None = None) -> None:
    """Per symbol and calendar week of bar date: what each trigger adds. `weekly_view` adds it up, late records included."""
    def store(new: DataFrame, epoch: int) -> None:
        epoch_log(log)(carried.week_sums(dated_bars(new)), epoch)

    run_each_once(by_pattern(records, pattern), checkpoint, store, trigger)


def weekly_view(spark: SparkSession, log: str) -> DataFrame:
    """Weekly summaries of all triggers so far."""
    return carried.week_means(carried.added_weeks(read_log(spark, log)))


def weekly_stats_closed(records: DataFrame, log: str, checkpoint: str, pattern: str = "prices", delay_days: int = 1,
                        trigger: dict | None = None) -> None:
    """Weekly summaries, each stored once its symbol has a bar `delay_days` after the week's end; later records are dropped.

    Each symbol has its own clock, so a bar of one never closes another's week. When the input ends, the weeks still
    open are stored as they are, and replaced if a later run goes on with them.
    """
    state = f"{checkpoint}/carried/weeks"

    def store(new: DataFrame, epoch: int) -> None:
        weeks = carried.next_weeks(dated_bars(new), carried.state_before(new.sparkSession, state, epoch, carried.WEEKS), delay_days)
        weeks = in_memory(weeks)
        at_once(new.sparkSession,
                lambda: epoch_log(log)(carried.week_means(weeks.where("closed")), 2 * epoch),
                lambda: epoch_log(state)(weeks.where("not closed").drop("closed"), epoch))
        weeks.unpersist()

    run_each_once(by_pattern(records, pattern), checkpoint, store, trigger)
    spark = records.sparkSession
    if (last := last_epoch(spark, state)) is not None:
        epoch_log(log)(carried.week_means(carried.state_before(spark, state, last + 1, carried.WEEKS)), 2 * last + 1)


# Routing with foreachBatch

def quarantine(records: DataFrame, quarantine_log: str, valid_log: str, checkpoint: str,
               trigger: dict | None = None) -> None:
    """Route undecodable price messages to a quarantine log and valid ones onward, per micro-batch.

    Records repeated within the stream are routed once.
    """
    q_write, v_write = epoch_log(quarantine_log), epoch_log(valid_log)

    def route(new: DataFrame, epoch: int) -> None:
        at_once(new.sparkSession, lambda: q_write(decode.quarantine_prices(new, dedupe=False), epoch), lambda: v_write(valid_bars(new), epoch))

    run_each_once(records, checkpoint, route, trigger)


def price_ingest(lines: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Publish CSV history lines, arriving as whole files, to topic `prices` in the log `log`, keyed by symbol.

    File name, line number, date and place travel with each message as its headers. A trigger may deliver a few large
    files, each read in one piece; so lines are dealt out to all tasks before they are parsed.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        # Kept in memory, or Spark would parse and filter the lines before it deals them out.
        lines = in_memory(batch.repartition("file_name", "line_no"))
        epoch_log(log)(message_records(ingest.ingest(lines).select(*ingest.INGEST_COLUMNS), "prices"), epoch)
        lines.unpersist()

    run(lines, checkpoint, sink=publish, trigger=trigger)


def ingested_prices(spark: SparkSession, log: str) -> DataFrame:
    """The published price messages with their symbols and headers."""
    text = {"symbol": F.col("key").cast("string"), "value": F.col("value").cast("string")}
    return read_log(spark, log).select(*[text.get(c, F.col(c)).alias(c) for c in ingest.INGEST_COLUMNS])


def replay_records(records: DataFrame, log: str, checkpoint: str, most: int, interval: str = "0 seconds") -> None:
    """Send the stored `records` once more in arrival order, at most `most` for each trigger, to the log `log`.

    A clock makes the triggers, one every `interval`, and each reads the records of its turn, which lie in a folder of
    their own. The turns are planned and filled when the replay begins and kept with the checkpoint: a replay that was
    stopped goes on with the next one, at the rate it began with.
    """
    spark = records.sparkSession
    plan = f"{checkpoint}/turns"
    if last_epoch(spark, plan) is None:
        epoch_log(plan)(turns_of(records, most), 0)
    turns = read_log(spark, plan).drop("epoch")
    planned = turns.count()
    filled = f"{checkpoint}/records"
    if last_epoch(spark, filled) is None:
        write_turns(distinct_records(records.select(*TOPIC_SCHEMA_COLUMNS)), turns, f"{filled}/epoch=0")

    def send(_: DataFrame, epoch: int) -> None:
        if epoch < planned:
            epoch_log(log)(spark.read.schema(TOPIC_SCHEMA).parquet(f"{filled}/epoch=0/turn={epoch}"), epoch)

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    query = (clock.writeStream.foreachBatch(send).option("checkpointLocation", f"{checkpoint}/clock")
             .trigger(processingTime=interval).start())
    while not query.awaitTermination(0.2):
        if query.lastProgress and query.lastProgress["batchId"] >= planned - 1:
            query.stop()


def replayed_records(spark: SparkSession, log: str) -> DataFrame:
    """The records that a replay has sent so far, with the number of the trigger that sent each."""
    return read_log(spark, log).select(*RECORD_ID, "key", "value", F.col("timestamp").alias("arrived_at"),
                                       F.col("epoch").cast("bigint").alias("trigger_id"))


def micro_batch_stats(records: DataFrame, log: str, checkpoint: str, pattern: str = "prices",
                      interval: str | None = None) -> None:
    """Summarise whatever price messages each micro-batch delivers, per symbol, as the original summariser did.

    With `interval` the trigger is wall-clock (`processingTime`); otherwise
    every available file is processed, one micro-batch per file.
    """
    def summarise_batch(batch: DataFrame, epoch: int) -> None:
        d = decode.decode_prices(batch, dedupe=True).where("is_valid")
        n = F.count(F.lit(1))
        s = d.groupBy("symbol").agg(
            n.alias("n_bars"),
            F.max_by("timestamp_text", F.struct("arrived_at", "topic", "partition", "offset")).alias("last_timestamp"),
            (F.sum("high") / n).alias("mean_high"), (F.sum("low") / n).alias("mean_low"),
            (F.sum("open") / n).alias("mean_open"), (F.sum("close") / n).alias("mean_close"),
            F.expr("sum(cast(volume as decimal(38,0))) div count(1)").cast("double").alias("mean_volume"),
            F.max_by("close", F.struct("arrived_at", "topic", "partition", "offset")).alias("last_close"))
        epoch_log(log)(s.withColumn("batch_id", F.lit(epoch).cast("bigint")), epoch)

    trigger = {"processingTime": interval} if interval else None
    run(by_pattern(records, pattern), checkpoint, sink=summarise_batch, trigger=trigger)
