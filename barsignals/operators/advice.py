"""Signals from summaries: statistic, its change from the previous summary, and a position.

The previous statistic of a symbol's summary `i` is that of summary `i - 1`
(0 for the first). Summaries built with the `previous` neighbour role (see
`barsignals.operators.batches`) carry the previous summary's means, so no
self-join or per-symbol window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.signals import DEFAULT_THRESHOLD, delta_percentage, position, statistic

SIGNAL_COLUMNS = ["symbol", "batch_id", "last_timestamp", "last_close", "statistic", "delta_percentage", "position"]


def statistic_of(prefix: str = "") -> Column:
    """The statistic from the `<prefix>mean_*` columns."""
    return statistic(F.col(f"{prefix}mean_volume"), F.col(f"{prefix}mean_high"), F.col(f"{prefix}mean_low"),
                     F.col(f"{prefix}mean_open"), F.col(f"{prefix}mean_close"))


def with_signal(summaries: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Add statistic, previous, delta_percentage and position.

    `summaries` must carry the `previous_` neighbour columns.
    """
    s = summaries.withColumn("statistic", statistic_of(""))
    s = s.withColumn("previous", F.when(F.col("previous_n") > 0, statistic_of("previous_")).otherwise(F.lit(0.0)))
    s = s.withColumn("delta_percentage", delta_percentage(F.col("statistic"), F.col("previous"), F.col("mean_volume")))
    return s.withColumn("position", position(F.col("delta_percentage"), threshold))


def backtest(signals: DataFrame) -> DataFrame:
    """What following the signals of each history file would have earned, one row per purchase.

    One share is bought at a buy while none is held, and sold at the next sell. So only the signals
    count that turn from sell (or the start) to buy and back. A file has a batch for every few trading
    days, which bounds the windows.
    """
    in_order = Window.partitionBy("file_name").orderBy("batch_id")
    turns = (signals.where(F.col("position").isin("buy", "sell"))
             .withColumn("before", F.lag("position", 1, "sell").over(in_order)).where(F.col("position") != F.col("before")))
    deal = F.struct("batch_id", "last_timestamp", "last_close")
    deals = turns.withColumn("sale", F.lead(deal).over(in_order)).where(F.col("position") == "buy")
    profit = F.col("sale.last_close") - F.col("last_close")
    return deals.select(
        "symbol", "file_name", F.col("batch_id").alias("buy_batch_id"), F.col("last_timestamp").alias("buy_timestamp"),
        F.col("last_close").alias("buy_close"), F.col("sale.batch_id").alias("sell_batch_id"),
        F.col("sale.last_timestamp").alias("sell_timestamp"), F.col("sale.last_close").alias("sell_close"),
        profit.alias("profit"), F.try_divide(profit, F.col("last_close")).alias("return_rate"))
