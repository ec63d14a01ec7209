"""Bar tables: daily and hourly roll-ups, calendar-week summaries, a maintained bar store, compaction.

Unlike five-arrival batches, these group by calendar time of the bar, so a
group's membership does not depend on arrival order and every step is a
plain keyed aggregate (partial on the map side). "First" and "last" inside
a group follow arrival order (timestamp, topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.numbers import whole_sum
from barsignals.functions.text import LENIENT_DATE_PATTERN, lenient_date
from barsignals.operators.advice import statistic_of
from barsignals.functions.signals import DEFAULT_THRESHOLD, delta_percentage, position
from barsignals.operators.decode import decode_prices, decode_stats
from barsignals.operators.hygiene import dated_prices

def _arrival_key() -> Column:
    return F.struct("arrived_at", "topic", "partition", "offset")

# A lenient date followed by one space and H:mm or H:mm:ss, nothing after.
_INTRADAY = LENIENT_DATE_PATTERN + r" (\d{1,2}):(\d{2})(?::(\d{2}))?$"


def window_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """Means, integer mean volume and the last arrival of the bars of each group."""
    n = F.count(F.lit(1))
    g = df.groupBy(*keys).agg(
        n.alias("n_bars"),
        (F.sum("open") / n).alias("mean_open"),
        (F.sum("high") / n).alias("mean_high"),
        (F.sum("low") / n).alias("mean_low"),
        (F.sum("close") / n).alias("mean_close"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_sumv"),
        F.max("arrived_at").alias("last_arrival"),
        F.max_by(F.struct(F.col("timestamp_text").alias("ts"), F.col("close").alias("c")), _arrival_key()).alias("_last"))
    return (g.withColumn("mean_volume", F.expr("_sumv div n_bars").cast("double"))
            .withColumn("last_timestamp", F.col("_last.ts"))
            .withColumn("last_close", F.col("_last.c"))
            .drop("_sumv", "_last"))


def daily_bars(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """One open-high-low-close-volume bar per symbol and bar date, intraday messages included."""
    d = dated_prices(records, pattern).where(F.col("bar_date").isNotNull())
    return d.groupBy("symbol", "bar_date").agg(
        F.min_by("open", _arrival_key()).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", _arrival_key()).alias("close"),
        whole_sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("records")).select(
        "symbol", "bar_date", "open", "high", "low", "close", "volume", "records")


def intraday_window_stats(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Hourly summaries of bars whose timestamp text carries a time of day."""
    d = dated_prices(records, pattern).where(F.col("bar_date").isNotNull())
    t = F.col("timestamp_text")
    hh = F.regexp_extract(t, _INTRADAY, 4).cast("int")
    mm = F.regexp_extract(t, _INTRADAY, 5).cast("int")
    ss_text = F.regexp_extract(t, _INTRADAY, 6)
    ss = F.when(ss_text == "", F.lit(0)).otherwise(ss_text.cast("int"))
    ok = F.coalesce(t.rlike(_INTRADAY), F.lit(False)) & (hh <= 23) & (mm <= 59) & (ss <= 59)
    start = F.timestamp_seconds(F.unix_date(F.col("bar_date")).cast("bigint") * 86400 + hh * 3600)
    d = d.where(ok).withColumn("window_start", start)
    s = window_summary(d, ["symbol", "window_start"])
    return s.select("symbol", "window_start", "n_bars", "mean_open", "mean_high", "mean_low", "mean_close",
                    "mean_volume", "last_close")


def week_start(bar_date: Column) -> Column:
    """The Monday of the bar date's week."""
    return F.date_sub(bar_date, F.dayofweek(bar_date) - 2 + F.when(F.dayofweek(bar_date) == 1, 7).otherwise(0))


def weekly_stats(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per symbol and calendar week of bar date: means, integer mean volume, last timestamp and close."""
    d = dated_prices(records, pattern).where(F.col("bar_date").isNotNull())
    s = window_summary(d.withColumn("window_start", week_start(F.col("bar_date"))), ["symbol", "window_start"])
    return s.select("symbol", "window_start", "n_bars", "last_timestamp", "mean_high", "mean_low", "mean_open",
                    "mean_close", "mean_volume", "last_close")


def weekly_signals(records: DataFrame, pattern: str = "prices", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Signals per symbol and calendar week, each week compared with the symbol's previous week with bars.

    The `lag` runs over the weekly table, which has at most one row per
    symbol and week: its size per symbol is bounded by the calendar span,
    not by the number of messages.
    """
    s = weekly_stats(records, pattern).withColumn("statistic", statistic_of(""))
    w = Window.partitionBy("symbol").orderBy("window_start")
    s = s.withColumn("previous", F.coalesce(F.lag("statistic").over(w), F.lit(0.0)))
    s = s.withColumn("delta_percentage", delta_percentage(F.col("statistic"), F.col("previous"), F.col("mean_volume")))
    s = s.withColumn("position", position(F.col("delta_percentage"), threshold))
    return s.select("symbol", "window_start", "last_close", "statistic", "delta_percentage", "position")


def bar_versions(records: DataFrame) -> DataFrame:
    """Every valid record with a bar text, as a version of the bar of its symbol and text."""
    d = decode_prices(records).where("is_valid").where(F.col("timestamp_text").isNotNull())
    return d.withColumnRenamed("timestamp_text", "bar_text").drop("is_valid")


def newest_bars(versions: DataFrame) -> DataFrame:
    """The bar table keyed by (symbol, bar text): the last-arriving version wins.

    `versions` counts the records merged into a key and `changed` tells
    whether any two of them disagree.
    """
    bar = F.struct("open", "high", "low", "close", "volume")
    g = versions.groupBy("symbol", "bar_text").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume", "arrived_at"), _arrival_key()).alias("w"),
        F.count(F.lit(1)).alias("versions"),
        F.min(bar).alias("_lo"), F.max(bar).alias("_hi"))
    return g.select("symbol", "bar_text", *[F.col(f"w.{c}").alias(c) for c in
                                             ("open", "high", "low", "close", "volume", "arrived_at")],
                    "versions", (F.col("_lo") != F.col("_hi")).alias("changed"))


def compact_stats(records: DataFrame) -> DataFrame:
    """The latest valid stats message per topic and symbol; invalid messages never win."""
    return latest_per_symbol(decode_stats(records).where("is_valid")).drop("partition")


def latest_per_symbol(stats: DataFrame) -> DataFrame:
    """The decoded stats message of each topic and symbol that comes last in arrival order."""
    fields = ["last_timestamp", "mean_high", "mean_low", "mean_open", "mean_close", "mean_volume", "last_close",
              "arrived_at", "partition", "offset"]
    g = stats.groupBy("topic", "symbol").agg(
        F.max_by(F.struct(*fields), F.struct("arrived_at", "partition", "offset")).alias("w"))
    return g.select("topic", "symbol", *[F.col(f"w.{c}").alias(c) for c in fields])


def weekdays_before(day: Column) -> Column:
    """Monday-to-Friday days from a fixed Monday up to, not including, `day`."""
    since_monday = F.unix_date(day) - F.lit(4)   # 1970-01-05 was a Monday
    weeks = F.floor(since_monday / 7)
    return weeks * 5 + F.least(F.pmod(since_monday, F.lit(7)), F.lit(5))


def bar_gaps(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Weekdays with no bar between two consecutive bar dates of a symbol.

    A quiet feed skips weekends and the odd holiday; a broken one leaves runs
    of missing weekdays. Each row is a pair of consecutive bar dates with at
    least one weekday between them. Bar dates are made distinct per symbol
    first (an aggregate combined on the map side), so the `lag` window runs
    over at most one row per symbol and day: its size per symbol is bounded by
    the calendar span, not by the number of messages.
    """
    days = dated_prices(records, pattern).where(F.col("bar_date").isNotNull()).select("symbol", "bar_date").distinct()
    w = Window.partitionBy("symbol").orderBy("bar_date")
    pairs = days.withColumn("previous_date", F.lag("bar_date").over(w)).where(F.col("previous_date").isNotNull())
    missing = weekdays_before(F.col("bar_date")) - weekdays_before(F.date_add(F.col("previous_date"), 1))
    return (pairs.withColumn("missing_weekdays", missing.cast("int"))
            .where(F.col("missing_weekdays") > 0)
            .select("symbol", "previous_date", "bar_date",
                    F.datediff("bar_date", "previous_date").alias("calendar_days"), "missing_weekdays"))


def market_breadth(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per trading day: how many symbols closed above, below or at the close of their previous bar.

    Each symbol has one row per day by then, so the `lag` window is bounded by the calendar span.
    """
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("bar_date"))
    days = daily_bars(records, pattern).select("bar_date", "close", before.alias("before"))
    close, before = F.col("close"), F.col("before")
    return days.groupBy("bar_date").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(close > before).alias("rising"),
        F.count_if(close < before).alias("falling"), F.count_if(close == before).alias("unchanged"),
        F.count_if(before.isNull()).alias("first_bars"))
