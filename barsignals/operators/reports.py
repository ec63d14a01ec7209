"""Reports over the flagship signals: counts, sweeps, transitions, scoring, streaks, smoothing.

All of them start from batch summaries that carry their neighbours' means
(see `barsignals.operators.batches`), so "the previous position" or "the next
mean close" never needs a per-symbol window or a self-join.
"""

from __future__ import annotations

from itertools import count, takewhile
from math import lcm, log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.signals import DEFAULT_THRESHOLD, delta_percentage, position
from barsignals.operators import batches
from barsignals.operators.advice import statistic_of, with_signal
from barsignals.operators.sequence import running_sum

BEFORE_PREVIOUS = ("before_previous", 2)
SWEEP_THRESHOLDS = [0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5]
SWEEP_SIZES = [1, 2, 5, 10, 20]
# So many of the largest common batches are dealt out together.
BATCHES_IN_BLOCK = 10
TUNING_THRESHOLDS = [0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5]
EWMA_WEIGHT = 0.2


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def signal_counts(signals: DataFrame) -> DataFrame:
    """Per symbol: batches, sells, buys, holds, infinite and undefined deltas."""
    d = F.col("delta_percentage")
    p = F.col("position")
    return signals.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("batches"),
        _count_if(p == "sell").alias("sells"),
        _count_if(p == "buy").alias("buys"),
        _count_if(p == "hold").alias("holds"),
        _count_if(F.abs(d) == F.lit(float("inf"))).alias("infinite"),
        _count_if(F.isnan(d)).alias("undefined"))


def _mix(df: DataFrame, keys: list[str], pos: Column) -> DataFrame:
    return df.withColumn("_p", pos).groupBy(*keys).agg(
        _count_if(F.col("_p") == "sell").alias("sells"),
        _count_if(F.col("_p") == "buy").alias("buys"),
        _count_if(F.col("_p") == "hold").alias("holds"))


def threshold_sweep(signals: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Per symbol and threshold: how many batches say sell, buy or hold."""
    swept = signals.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    return _mix(swept, ["symbol", "threshold"], position(F.col("delta_percentage"), F.col("threshold")))


def batch_size_sweep(records: DataFrame, sizes: list[int] = SWEEP_SIZES, pattern: str = "prices") -> DataFrame:
    """Per symbol and batch size: batches and their sell, buy and hold counts.

    Every size is computed on its own, with its own previous statistic. Bars are dealt out once for all sizes, in blocks
    that hold whole batches of each; only a block's last batches also go to the next block, where they come before its first.
    """
    bars = batches.bar_inputs(batches.sequenced_bars(records, pattern))
    width = BATCHES_IN_BLOCK * lcm(*sizes)
    own = F.floor(F.col("rank") / width)
    last = F.col("rank") % width >= width - max(sizes)
    blocks = bars.withColumn("block", F.explode(F.when(last, F.array(own, own + 1)).otherwise(F.array(own)))).repartition("symbol", "block")
    per_size = blocks.withColumn("batch_size", F.explode(F.array(*[F.lit(int(s)) for s in sizes])))
    # One aggregate serves every size: the batch id depends on the row's size.
    summaries = batches.summarise(per_size, size=F.col("batch_size"), keys=("symbol", "block", "batch_size"),
                                  neighbours=(batches.PREVIOUS,))
    signals = with_signal(summaries.where(F.floor(F.col("batch_id") * F.col("batch_size") / width) == F.col("block")))
    out = signals.groupBy("symbol", F.col("batch_size").alias("n")).agg(
        F.count(F.lit(1)).alias("batches"),
        _count_if(F.col("position") == "sell").alias("sells"),
        _count_if(F.col("position") == "buy").alias("buys"),
        _count_if(F.col("position") == "hold").alias("holds"))
    return out.withColumn("n", F.col("n").cast("int"))


def signals_with_history(records: DataFrame, pattern: str = "prices",
                         neighbours: tuple[tuple[str, int], ...] = (batches.PREVIOUS,)) -> DataFrame:
    """Flagship signals whose rows also carry the given neighbours' means."""
    return with_signal(batches.summarise_topics(records, pattern, neighbours=neighbours))


def signal_transitions(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per symbol: how often the position changes from one value to another between batches."""
    s = signals_with_history(records, pattern, (batches.PREVIOUS, BEFORE_PREVIOUS))
    prev_stat = statistic_of("previous_")
    before = F.when(F.col("before_previous_n") > 0, statistic_of("before_previous_")).otherwise(F.lit(0.0))
    prev_pos = position(delta_percentage(prev_stat, before, F.col("previous_mean_volume")), DEFAULT_THRESHOLD)
    return (s.where(F.col("batch_id") >= 1)
            .select("symbol", prev_pos.alias("from_position"), F.col("position").alias("to_position"))
            .groupBy("symbol", "from_position", "to_position").agg(F.count(F.lit(1)).alias("transitions")))


def scored_batches(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Signals of batches that have a next batch, with `went_down` / `went_up` of the mean close."""
    s = signals_with_history(records, pattern, (batches.PREVIOUS, batches.NEXT))
    return (s.where(F.col("next_n") > 0)
            .withColumn("went_down", F.col("next_mean_close") < F.col("mean_close"))
            .withColumn("went_up", F.col("next_mean_close") > F.col("mean_close")))


def signal_hit_rate(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per symbol: scored sells and buys, how many were right, and the hit rate.

    Every symbol with signals gets a row; one whose batches are never followed
    by another has zero counts and a null rate.
    """
    s = signals_with_history(records, pattern, (batches.PREVIOUS, batches.NEXT))
    scored = F.col("next_n") > 0
    sell, buy = scored & (F.col("position") == "sell"), scored & (F.col("position") == "buy")
    out = s.groupBy("symbol").agg(
        _count_if(sell).alias("sells"),
        _count_if(sell & (F.col("next_mean_close") < F.col("mean_close"))).alias("sells_right"),
        _count_if(buy).alias("buys"),
        _count_if(buy & (F.col("next_mean_close") > F.col("mean_close"))).alias("buys_right"))
    scored = F.col("sells") + F.col("buys")
    return out.withColumn("hit_rate", F.when(scored > 0, (F.col("sells_right") + F.col("buys_right")) / scored))


def tune_threshold(records: DataFrame, pattern: str = "prices", thresholds: list[float] = TUNING_THRESHOLDS,
                   min_scored: int = 10, train_share: float = 0.8) -> DataFrame:
    """Per symbol: the threshold with the best score on the earlier scored batches, tested on the later ones.

    Score = right minus wrong sells and buys. Ties go to the larger threshold.
    """
    s = scored_batches(records, pattern)
    m = s.groupBy("symbol").agg(F.count(F.lit(1)).alias("m"))
    s = s.join(m.where(F.col("m") >= min_scored), "symbol")
    s = s.withColumn("train", F.col("batch_id") < F.floor(F.col("m") * F.lit(train_share)))
    s = s.withColumn("t", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    p = position(F.col("delta_percentage"), F.col("t"))
    right = ((p == "sell") & F.col("went_down")) | ((p == "buy") & F.col("went_up"))
    wrong = ((p == "sell") & ~F.col("went_down")) | ((p == "buy") & ~F.col("went_up"))
    per_t = s.groupBy("symbol", "t").agg(
        (_count_if(F.col("train") & right) - _count_if(F.col("train") & wrong)).alias("train_score"),
        _count_if(~F.col("train") & right).alias("test_right"),
        _count_if(~F.col("train") & wrong).alias("test_wrong"))
    best = per_t.groupBy("symbol").agg(
        F.max_by(F.struct("t", "train_score", "test_right", "test_wrong"), F.struct("train_score", "t")).alias("b"))
    return best.select("symbol", F.col("b.t").alias("threshold"), F.col("b.train_score").alias("train_score"),
                       F.col("b.test_right").alias("test_right"), F.col("b.test_wrong").alias("test_wrong"))


def latest_signals(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per symbol, the signal of its most recent batch, with that batch's bar count."""
    s = signals_with_history(records, pattern)
    cols = ["batch_id", "n_bars", "last_timestamp", "last_close", "delta_percentage", "position"]
    latest = s.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select("symbol", *[F.col(f"r.{c}").alias(c) for c in cols])


def position_streaks(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Maximal runs of the same position per symbol, in batch order.

    A run starts where the position differs from the previous batch's; the
    run number is a blocked running count of starts, so no window spans a
    whole symbol.
    """
    s = signals_with_history(records, pattern, (batches.PREVIOUS, BEFORE_PREVIOUS))
    before = F.when(F.col("before_previous_n") > 0, statistic_of("before_previous_")).otherwise(F.lit(0.0))
    prev_pos = position(delta_percentage(statistic_of("previous_"), before, F.col("previous_mean_volume")))
    starts = s.withColumn("_start", F.when((F.col("batch_id") == 0) | (prev_pos != F.col("position")), 1)
                          .otherwise(0))
    numbered = running_sum(starts.select("symbol", "batch_id", "position", "_start"), ["symbol"], "batch_id",
                           "_start", "streak")
    return (numbered.groupBy("symbol", "streak")
            .agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
                 F.min("position").alias("position"))
            .withColumn("length", F.col("last_batch") - F.col("first_batch") + 1)
            .drop("streak"))


def ewma(df: DataFrame, keys: list[str], index: str, value: str, output: str, weight: float = EWMA_WEIGHT) -> DataFrame:
    """Exponentially weighted moving average over a dense index: e_0 = x_0, e_i = w x_i + (1-w) e_{i-1}.

    Unrolled, e_i = sum over k <= i of (1-w)^(i-k) a_k with a_0 = x_0 and
    a_k = w x_k. Blocks of consecutive indices are as wide as the scaled terms
    stay finite. A window sums them inside each block, and each block also
    receives the decayed totals of the blocks before it, as far back as their
    weight is a number above 0 at all. Nothing is gathered per key, so a hot
    key is spread over its blocks.
    """
    decay = 1.0 - weight
    block = max(1, int(-100 / log10(decay))) if decay else 1
    weights = list(takewhile(lambda w: w > 0, (decay ** (block * m) for m in count())))
    a = F.when(F.col(index) == 0, F.col(value)).otherwise(F.lit(weight) * F.col(value))
    blocked = (df.withColumn("_block", F.floor(F.col(index) / F.lit(block)).cast("bigint"))
               .withColumn("_pos", F.col(index) - F.col("_block") * F.lit(block))
               .withColumn("_a", a))
    inner = Window.partitionBy(*keys, "_block").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    scaled = F.col("_a") * F.pow(F.lit(decay), -F.col("_pos"))
    blocked = blocked.withColumn("_local", F.sum(scaled).over(inner) * F.pow(F.lit(decay), F.col("_pos")))
    # Contribution of a whole block to the end of that block.
    totals = blocked.groupBy(*keys, "_block").agg(
        F.sum(F.col("_a") * F.pow(F.lit(decay), F.lit(block - 1) - F.col("_pos"))).alias("_total"))
    sent = totals.select(*keys, "_block", "_total", F.posexplode(F.array(*map(F.lit, weights))).alias("_m", "_w"))
    carry = (sent.groupBy(*keys, (F.col("_block") + F.col("_m") + 1).alias("_block"))
             .agg(F.sum(F.col("_total") * F.col("_w")).alias("_carry")))
    same = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in (*keys, "_block")]
    out = blocked.alias("_l").join(carry.alias("_r"), same, "left").select("_l.*", "_r._carry")
    value_out = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0.0)) * F.pow(F.lit(decay), F.col("_pos") + 1)
    return out.withColumn(output, value_out).drop("_block", "_pos", "_a", "_local", "_carry")


def ewma_statistic(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Per symbol and batch: the statistic and its exponentially weighted moving average."""
    s = signals_with_history(records, pattern).select("symbol", "batch_id", "statistic")
    return ewma(s, ["symbol"], "batch_id", "statistic", "ewma")


def delta_quantiles(signals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: count of finite deltas and their approximate 5th, 50th and 95th percentiles.

    `percentile_approx` keeps a bounded-size summary per symbol; its rank
    error is at most n / accuracy.
    """
    d = F.col("delta_percentage")
    finite = signals.where(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))))
    q = F.percentile_approx(d, [0.05, 0.5, 0.95], accuracy)
    return (finite.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))
