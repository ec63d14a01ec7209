"""Batch jobs over a folder of tables, one function per job.

Each job takes a `SparkSession` and the folder holding the tables
(`price_records.parquet`, `stat_records.parquet`, `quote_lines.parquet`,
`consumer_groups.parquet`, `committed_offsets.parquet`) and returns a
DataFrame. Jobs that learn a model train it when called. Jobs that publish
messages, write lines or keep a table do so in their folder `out`, a new one
under the checkpoint folder unless given, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.config import run_folder
from barsignals.functions.numbers import whole_sum
from barsignals.operators import (advice, archive, bars, batches, consumers, decode, delivery, hygiene, ingest, messages, models,
                                  pipeline, reports, risk, sketches)
from barsignals.sources.history import read_quote_lines
from barsignals.sources.outputs import append_new, publish, store_versions, write_lines, write_table
from barsignals.sources.topics import RECORD_ID, by_pattern, read_table


def price_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_records")


def summary_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summary_records")


def stat_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stat_records")


def quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_lines")


def consumer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_groups")


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "committed_offsets")


# Decoding and quarantine

def decode_price_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every price message as a typed bar with a validity flag."""
    return decode.decode_prices(price_records(spark, folder))


def decode_stat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stats message as typed summary fields with a validity flag."""
    return decode.decode_stats(stat_records(spark, folder))


def quarantine_price_records(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable price messages with their reason, written to a quarantine table."""
    return write_table(decode.quarantine_prices(price_records(spark, folder)),
                       run_folder(spark, "quarantine_price_records"))


def quarantine_stat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable stats messages with their reason, written to a quarantine table."""
    return write_table(decode.quarantine_stats(stat_records(spark, folder)),
                       run_folder(spark, "quarantine_stat_records"))


# Summaries and signals

def _publish_summaries(spark: SparkSession, folder: str, pattern: str, out: str) -> DataFrame:
    """Stats messages to topic `stats` under `out`, undecodable records to its quarantine table."""
    records = price_records(spark, folder)
    append_new(decode.quarantine_prices(by_pattern(records, pattern)), f"{out}/quarantine", RECORD_ID)
    s = batches.summarise_topics(records, pattern)
    published = publish(s.withColumn("value", messages.stats_message(s)), f"{out}/topics", "stats",
                        ["key", "batch_id"])
    return published.select(*batches.SUMMARY_COLUMNS)


def summarise_price_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Five-arrival batch summaries per symbol of the topics named `prices` in any case, published once each."""
    return _publish_summaries(spark, folder, "prices", out or run_folder(spark, "summarise_price_topics"))


def summarise_all_price_feeds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Five-arrival batch summaries over every feed whose name starts with `prices`, published once each."""
    return _publish_summaries(spark, folder, "prices.*", out or run_folder(spark, "summarise_all_price_feeds"))


def trading_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Price messages straight to per-symbol signals every five arrivals."""
    return reports.signals_with_history(price_records(spark, folder)).select(*advice.SIGNAL_COLUMNS)


def _advise(spark: SparkSession, folder: str, per_poll: int, label: str) -> DataFrame:
    """Signals of topic `stats`, stored as a table and as one text line each."""
    out = run_folder(spark, label)
    s = advice.with_signal(batches.roll_up_polls(stat_records(spark, folder), per_poll))
    signals = write_table(s.withColumn("line", messages.signal_line()), f"{out}/signals")
    write_lines(signals, f"{out}/lines")
    return signals


def advise_stats_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Signals from topic `stats`, one poll per stats message."""
    return _advise(spark, folder, 1, "advise_stats_topic").select(
        "symbol", "poll_id", "last_timestamp", "last_close", "statistic", "delta_percentage", "position")


def advise_stats_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Signals from topic `stats`, each poll averaging three consecutive messages."""
    return _advise(spark, folder, 3, "advise_stats_polls").select(
        "symbol", "poll_id", "n_records", "last_timestamp", "last_close", "statistic", "delta_percentage", "position")


def stats_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch summary as the stats message text, numbers spelled exactly."""
    s = batches.summarise_topics(price_records(spark, folder), "prices")
    return s.select("symbol", "batch_id", messages.stats_message(s).alias("value"))


def signal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship signals as `lastTimestamp,stockSymbol,lastClose,deltaPercentage,position` lines, written as text."""
    out = run_folder(spark, "signal_lines")
    s = reports.signals_with_history(price_records(spark, folder))
    signals = write_table(s.select("symbol", "batch_id", messages.signal_line().alias("line")), f"{out}/signals")
    write_lines(signals, f"{out}/lines")
    return signals


def signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: batches and sell, buy, hold, infinite and undefined counts."""
    return reports.signal_counts(trading_signals(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and threshold: sells, buys and holds."""
    return reports.threshold_sweep(trading_signals(spark, folder))


def batch_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and batch size: batches, sells, buys and holds."""
    return reports.batch_size_sweep(price_records(spark, folder))


def signal_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: counts of position changes between consecutive batches."""
    return reports.signal_transitions(price_records(spark, folder))


def signal_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: how often sells and buys were followed by the expected mean-close move."""
    return reports.signal_hit_rate(price_records(spark, folder))


def latest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: the signal of its latest batch, written as the table of current advice."""
    return write_table(reports.latest_signals(price_records(spark, folder)), run_folder(spark, "latest_signals"))


def position_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of identical consecutive positions per symbol."""
    return reports.position_streaks(price_records(spark, folder))


def ewma_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and batch: statistic and its exponentially weighted moving average."""
    return reports.ewma_statistic(price_records(spark, folder))


def tune_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: the threshold learnt on earlier batches and its score on later ones."""
    return reports.tune_threshold(price_records(spark, folder))


def approx_delta_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: approximate 5th, 50th and 95th percentiles of the finite deltas."""
    return reports.delta_quantiles(trading_signals(spark, folder))


def weekly_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signals per symbol and calendar week of bar date."""
    return bars.weekly_signals(price_records(spark, folder))


def predict_next_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: least-squares trend forecast of the latest batch's mean close."""
    return models.predict_next_close(price_records(spark, folder))


def direction_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of a classifier for the next batch's mean-close direction."""
    return models.direction_classifier(price_records(spark, folder))


def cluster_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols clustered by the shape of their signal history."""
    return models.cluster_symbols(price_records(spark, folder))


# CSV ingest

def quote_line_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV line classified by field count, dates, numbers and ingest outcome."""
    return ingest.line_checks(quote_lines(spark, folder)).select(
        "file_name", "line_no", "symbol", "n_fields", "trade_date", "strict_date", "numbers_ok", "kept",
        "kept_strict", "reason")


def ingest_price_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """CSV lines to keyed JSON price messages on topic `prices`, oldest first per file."""
    out = out or run_folder(spark, "ingest_price_files")
    priced = ingest.ingest(quote_lines(spark, folder)).select(*ingest.INGEST_COLUMNS)
    return publish(priced, f"{out}/topics", "prices", ["file_name", "line_no"])


def ingest_price_files_strict(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Strictly validated CSV lines to topic `prices`, the rejected ones to a quarantine table with their reason."""
    out = out or run_folder(spark, "ingest_price_files_strict")
    kept, rejected = ingest.ingest_strict(quote_lines(spark, folder))
    append_new(rejected, f"{out}/quarantine", ["file_name", "line_no"])
    return publish(kept.select(*ingest.INGEST_COLUMNS), f"{out}/topics", "prices", ["file_name", "line_no"])


def quote_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: lines by outcome, trade-date span, repeated dates and header."""
    return ingest.file_report(quote_lines(spark, folder))


def risk_return_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: growth, volatility, deepest fall and dependence on the whole market, from adjusted prices."""
    return risk.risk_and_return(risk.adjusted_prices(quote_lines(spark, folder)))


def trading_signals_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Five-bar signals computed per CSV file from its kept lines, oldest first."""
    b = ingest.bars_from_messages(ingest.ingest(quote_lines(spark, folder)))
    s = batches.summarise(batches.bar_inputs(b), index="seq", keys=("file_name", "symbol"),
                          neighbours=(batches.PREVIOUS,))
    return advice.with_signal(s).select("symbol", "file_name", "batch_id", "last_timestamp", "last_close",
                                        "statistic", "delta_percentage", "position")


def backtest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """What each purchase and later sale by the signals of history files would have earned."""
    return advice.backtest(trading_signals_from_files(spark, folder))


def load_history_folder(spark: SparkSession, history: str) -> DataFrame:
    """The text files under `history` as a table of typed bars with file names and line numbers."""
    return write_table(ingest.history_bars(read_quote_lines(spark, history)), run_folder(spark, "load_history_folder"))


def three_stage_run(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files -> price topic -> stats topic -> signal lines, each stage written and re-read."""
    out = pipeline.three_stages(quote_lines(spark, folder), run_folder(spark, "three_stage_run"))
    return out.select("symbol", "poll_id", "last_timestamp", "last_close", "delta_percentage", "position")


# Feed hygiene

def price_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Price messages sent more than once with the same topic, key and value."""
    return hygiene.price_resends(price_records(spark, folder))


def dedupe_price_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per distinct topic, key and value, the first to arrive, written as a table."""
    return write_table(hygiene.dedupe_records(price_records(spark, folder)), run_folder(spark, "dedupe_price_records"))


def late_price_records(spark: SparkSession, folder: str) -> DataFrame:
    """Price messages that arrive after a newer bar of the same symbol."""
    return hygiene.late_prices(price_records(spark, folder))


def bar_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bars whose numbers fail a sanity check."""
    return hygiene.bar_sanity(price_records(spark, folder))


def symbol_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only in letter case or surrounding white space."""
    return hygiene.key_variants(price_records(spark, folder), stat_records(spark, folder))


def repeated_bar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol and bar text pairs that arrive more than once, and whether copies disagree."""
    return hygiene.repeated_bar_dates(price_records(spark, folder))


def topic_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and topic: records, valid records, symbols, partitions and arrival span."""
    return hygiene.topic_activity(price_records(spark, folder), stat_records(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, topic and partition: key skew."""
    return hygiene.partition_skew(price_records(spark, folder), stat_records(spark, folder))


def producer_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay runs per topic and symbol: arrivals at most ten minutes apart."""
    return hygiene.producer_runs(price_records(spark, folder))


def normalise_price_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid price message in one canonical JSON form with numbers, written with its key."""
    d = decode.decode_prices(price_records(spark, folder)).where("is_valid")
    normal = d.select("topic", "partition", "offset", "symbol", messages.price_message_numbers().alias("value"))
    return write_table(normal, run_folder(spark, "normalise_price_messages"))


# Delivery of summaries

def signal_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: how long after a batch's last bar its stats message arrives."""
    return delivery.signal_latency(price_records(spark, folder), summary_records(spark, folder))


def republish_lost_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second batches whose stats message is missing or wrong, published again to topic `live_stats`."""
    lost = delivery.lost_stats(price_records(spark, folder), summary_records(spark, folder))
    published = publish(lost.withColumn("value", messages.stats_message(lost)), run_folder(spark, "republish_lost_stats"),
                        "live_stats", ["key", "batch_start"])
    return published.select(*lost.columns)


# Bar tables

def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One daily OHLCV bar per symbol and bar date."""
    return bars.daily_bars(price_records(spark, folder))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive bar dates of a symbol with weekdays missing between them."""
    return bars.bar_gaps(price_records(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day: symbols that closed higher, lower and unchanged."""
    return bars.market_breadth(price_records(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with more than three times the previous batch's mean volume."""
    return batches.volume_spikes(price_records(spark, folder))


def intraday_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summaries of intraday bars."""
    return bars.intraday_window_stats(price_records(spark, folder))


def upsert_bar_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The bar store keyed by symbol and bar text, last arrival winning.

    The store holds each merged record once and is folded when read, so merging records again, in
    any order or portions, changes nothing.
    """
    out = out or run_folder(spark, "upsert_bar_store")
    return bars.newest_bars(append_new(bars.bar_versions(price_records(spark, folder)), f"{out}/versions", RECORD_ID))


def compact_stats_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid stats message per topic and symbol, written as the compacted table."""
    return write_table(bars.compact_stats(stat_records(spark, folder)), run_folder(spark, "compact_stats_topic"))


def weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly per-symbol summaries of price bars (the table form of the weekly stream)."""
    return bars.weekly_stats(price_records(spark, folder))


# Sketches

def top_symbols_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols with the most volume per price topic."""
    d = decode.decode_prices(price_records(spark, folder)).where("is_valid")
    totals = d.groupBy("topic", "symbol").agg(whole_sum("volume").alias("total_volume"))
    # Ranked over per-(topic, symbol) totals: one row per symbol of a topic.
    w = Window.partitionBy("topic").orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)
            .select("topic", "rank", "symbol", "total_volume"))


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Per price topic: approximate distinct symbols and exact records."""
    return sketches.approx_distinct_symbols(price_records(spark, folder))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Per price topic: symbols holding at least one percent of its records."""
    return sketches.heavy_symbols(price_records(spark, folder))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per price topic: approximate median and 99th percentile of bar volume."""
    return sketches.volume_quantiles(price_records(spark, folder))


# Consumer groups

def committed_positions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each group's current committed offset per topic partition, of all commits merged so far."""
    out = out or run_folder(spark, "committed_positions")
    commits = committed_offsets(spark, folder).distinct()
    return consumers.committed_positions(append_new(commits, f"{out}/commits", commits.columns))


def topic_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every group's subscription resolved to topics, with their record counts."""
    return consumers.subscription_counts(spark, consumer_groups(spark, folder), price_records(spark, folder),
                                         stat_records(spark, folder))


def resume_consumer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Records each group reads when restarted from its latest commits."""
    return consumers.resume_reads(spark, consumer_groups(spark, folder), committed_offsets(spark, folder),
                                  price_records(spark, folder), stat_records(spark, folder))


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and subscribed partition: records left unread."""
    return consumers.group_lag(spark, consumer_groups(spark, folder), committed_offsets(spark, folder),
                               price_records(spark, folder), stat_records(spark, folder))


def summarise_per_consumer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The summarise stage run for every summarise group, each publishing to its own topic."""
    out = out or run_folder(spark, "summarise_per_consumer")
    s = consumers.summarise_per_group(spark, consumer_groups(spark, folder), price_records(spark, folder),
                                      stat_records(spark, folder))
    published = publish(s.withColumn("value", messages.stats_message(s)), f"{out}/topics", F.col("out_topic"),
                        ["group_id", "key", "batch_id"])
    return published.drop("value")


def signals_per_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """The advise stage run for every advise group, with one text line per signal in the group's folder."""
    out = run_folder(spark, "signals_per_consumer")
    s = consumers.signals_per_group(consumer_groups(spark, folder), stat_records(spark, folder))
    signals = write_table(s.withColumn("line", messages.signal_line()), f"{out}/signals")
    write_lines(signals, f"{out}/lines", partition_by=["group_id"])
    return signals.drop("line")


# Archive

def archive_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every message of all topics in an archive by topic and arrival day, once each; returns the archive's manifest."""
    out = out or run_folder(spark, "archive_topics")
    tables = {"price_records": price_records(spark, folder), "stat_records": stat_records(spark, folder),
              "summary_records": summary_records(spark, folder)}
    archived = append_new(archive.archive_records(tables), f"{out}/records", archive.ARCHIVED_ID,
                          partition_by=["source", "topic", "arrival_date"])
    return store_versions(archive.manifest(archived), f"{out}/manifest", archive.MANIFEST_ID)
