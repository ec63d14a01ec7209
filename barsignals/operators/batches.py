"""Per-symbol batch summaries of price bars and poll roll-ups of summaries.

A batch is every `size` consecutive arrivals of one symbol. Its summary holds
the plain means of open, high, low and close, the integer mean of volume
(integer sum divided by the count, truncated toward zero), and the timestamp
text and close of the batch's last arrival.

A poll groups consecutive stats summaries of a symbol. Its means are the
unweighted means of the summaries' means (summaries carry no counts), and its
volume truncates each summary's volume before and after averaging.

Neighbouring batches. Signals compare a batch with the one before it, and
scoring compares it with the one after. Rather than joining the summary table
with itself (which would evaluate the whole pipeline twice) or running a
`lag` window per symbol (which would put a hot symbol in one task), each row
is sent to its own batch and, tagged, to the batch that needs it as a
neighbour. One `groupBy(symbol, batch_id)` then yields a batch's own means
and its neighbours' means together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.operators.decode import decode_prices, decode_stats
from barsignals.operators.sequence import arrival_chunk, number_in_order
from barsignals.sources.topics import by_name, by_pattern

BATCH_SIZE = 5
ARRIVAL = ["arrived_at", "topic", "partition", "offset"]
SUMMARY_COLUMNS = ["symbol", "batch_id", "n_bars", "last_timestamp", "mean_high", "mean_low", "mean_open",
                   "mean_close", "mean_volume", "last_close"]
# Neighbour roles: name -> how far ahead of the row's own batch it is used.
PREVIOUS = ("previous", 1)
NEXT = ("next", -1)


def sequenced_bars(records: DataFrame, pattern: str | None = "prices") -> DataFrame:
    """Valid price bars of the matched topics, numbered per symbol in arrival order (`rank`).

    Records repeated with the same (topic, partition, offset) count once;
    resends with other offsets are separate arrivals.
    """
    if pattern is not None:
        records = by_pattern(records, pattern)
    bars = decode_prices(records, dedupe=False).where("is_valid")
    return number_in_order(bars, ["symbol"], ARRIVAL, arrival_chunk("arrived_at"), "rank", drop_copies=True)


def sequenced_stats(records: DataFrame, topic: str | None = "stats") -> DataFrame:
    """Valid stats summaries of one topic, numbered per symbol in arrival order (`rank`)."""
    if topic is not None:
        records = by_name(records, topic)
    stats = decode_stats(records, dedupe=False).where("is_valid")
    return number_in_order(stats, ["symbol"], ARRIVAL, arrival_chunk("arrived_at"), "rank", drop_copies=True)


def bar_inputs(bars: DataFrame) -> DataFrame:
    """Price bars in the common input layout of `summarise`."""
    return bars.select("*", F.col("timestamp_text").alias("_ts"), F.col("close").alias("_last"),
                       F.col("high").alias("_h"), F.col("low").alias("_l"), F.col("open").alias("_o"),
                       F.col("close").alias("_c"), F.col("volume").alias("_v"))


def stats_inputs(stats: DataFrame) -> DataFrame:
    """Stats summaries in the common input layout of `summarise` (volume truncated)."""
    return stats.select("*", F.col("last_timestamp").alias("_ts"), F.col("last_close").alias("_last"),
                        F.col("mean_high").alias("_h"), F.col("mean_low").alias("_l"),
                        F.col("mean_open").alias("_o"), F.col("mean_close").alias("_c"),
                        F.coalesce(F.col("mean_volume").try_cast("bigint"), F.lit(0)).alias("_v"))


def _means(prefix: str, role: Column | None, index: str) -> list[Column]:
    def pick(c: str) -> Column:
        return F.col(c) if role is None else F.when(role, F.col(c))

    n = F.count(F.lit(1) if role is None else F.when(role, F.lit(1)))
    prices = F.struct(F.col(index).alias("at"), "_h", "_l", "_o", "_c")
    prices = F.array_sort(F.collect_list(prices if role is None else F.when(role, prices)))

    def mean(c: str) -> Column:
        """Added up in arrival order, so that reruns agree to the last bit; a batch holds a few rows."""
        return F.aggregate(prices, F.lit(0.0), lambda total, x: total + F.coalesce(x[c], F.lit(0.0))) / F.nullif(n, F.lit(0))

    return [
        n.alias(f"{prefix}n"),
        F.max_by(pick("_ts"), pick(index)).alias(f"{prefix}last_timestamp"),
        mean("_h").alias(f"{prefix}mean_high"),
        mean("_l").alias(f"{prefix}mean_low"),
        mean("_o").alias(f"{prefix}mean_open"),
        mean("_c").alias(f"{prefix}mean_close"),
        F.sum(pick("_v").cast("decimal(38,0)")).alias(f"{prefix}sum_volume"),
        F.max_by(pick("_last"), pick(index)).alias(f"{prefix}last_close"),
    ]


def _volume_means(df: DataFrame, prefixes: list[str]) -> DataFrame:
    """Integer mean volume: the exact integer sum divided by the count, truncated toward zero."""
    for p in prefixes:
        mean = F.when(F.col(f"{p}n") > 0, F.expr(f"`{p}sum_volume` div `{p}n`")).cast("double")
        df = df.withColumn(f"{p}mean_volume", mean).drop(f"{p}sum_volume")
    return df


def summarise(rows: DataFrame, size: int | Column = BATCH_SIZE, index: str = "rank", keys: tuple[str, ...] = ("symbol",),
              neighbours: tuple[tuple[str, int], ...] = (), output: str = "batch_id",
              extra: tuple[Column, ...] = ()) -> DataFrame:
    """One summary per key and group of `size` consecutive rows (`output = index div size`).

    `rows` is in the layout of `bar_inputs` or `stats_inputs`. Without neighbours, `extra` aggregates are added. For each
    neighbour role `(name, shift)` the summary also carries `<name>_n`,
    `<name>_mean_high`, ... of the group `shift` places before it (`n` is 0
    when there is none).
    """
    width = size if isinstance(size, Column) else F.lit(size)
    own = F.floor(F.col(index) / width).cast("bigint")
    if not neighbours:
        out = rows.withColumn(output, own).groupBy(*keys, output).agg(*_means("", None, index), *extra)
        return _volume_means(out, [""]).withColumnRenamed("n", "n_bars")
    roles = [F.struct(F.lit("own").alias("role"), own.alias("gid"))]
    roles += [F.struct(F.lit(name).alias("role"), (own + F.lit(shift)).alias("gid")) for name, shift in neighbours]
    tagged = (rows.withColumn("_r", F.explode(F.array(*roles)))
              .withColumn(output, F.col("_r.gid")).withColumn("_role", F.col("_r.role")))
    aggs = _means("", F.col("_role") == "own", index)
    for name, _ in neighbours:
        aggs += _means(f"{name}_", F.col("_role") == name, index)
    out = tagged.where(F.col(output) >= 0).groupBy(*keys, output).agg(*aggs).where(F.col("n") > 0)
    return _volume_means(out, [""] + [f"{name}_" for name, _ in neighbours]).withColumnRenamed("n", "n_bars")


def summarise_topics(records: DataFrame, pattern: str = "prices", size: int = BATCH_SIZE,
                     neighbours: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """Batch summaries of the price topics matching `pattern`."""
    return summarise(bar_inputs(sequenced_bars(records, pattern)), size, neighbours=neighbours)


def roll_up_polls(records: DataFrame, per_poll: int = 1, topic: str = "stats",
                  neighbours: tuple[tuple[str, int], ...] = (PREVIOUS,)) -> DataFrame:
    """Poll roll-ups of the stats topic: `per_poll` consecutive messages per poll."""
    polls = summarise(stats_inputs(sequenced_stats(records, topic)), per_poll, neighbours=neighbours,
                      output="poll_id")
    return polls.withColumnRenamed("n_bars", "n_records")


def volume_spikes(records: DataFrame, pattern: str = "prices", multiple: float = 3.0,
                  size: int = BATCH_SIZE) -> DataFrame:
    """Bars whose volume exceeds `multiple` times the previous batch's mean volume of the symbol.

    Under the signal rule a volume jump alone can flip a batch's position,
    so these bars explain many signals. The trailing mean is the previous
    batch's integer mean volume, as in its summary; a symbol's first batch
    has none and yields no spikes. Each bar goes to its own batch and, tagged,
    to the next one, so a single `groupBy(symbol, batch_id)` holds a batch's
    bars (at most `size` of them) next to the previous batch's volume sums.
    """
    bars = sequenced_bars(records, pattern)
    own = F.floor(F.col("rank") / F.lit(size)).cast("bigint")
    tagged = bars.withColumn("_r", F.explode(F.array(
        F.struct(F.lit(True).alias("own"), own.alias("gid")),
        F.struct(F.lit(False).alias("own"), (own + F.lit(1)).alias("gid")))))
    is_own, is_prev = F.col("_r.own"), ~F.col("_r.own")
    bar = F.struct("rank", "timestamp_text", "volume", "topic", "partition", "offset")
    g = tagged.groupBy("symbol", F.col("_r.gid").alias("batch_id")).agg(
        F.collect_list(F.when(is_own, bar)).alias("_bars"),
        F.sum(F.when(is_prev, F.col("volume").cast("decimal(38,0)"))).alias("_pv"),
        F.count(F.when(is_prev, F.lit(1))).alias("_pn"))
    g = g.where((F.col("_pn") > 0) & (F.size("_bars") > 0))
    g = g.withColumn("trailing_mean_volume", F.expr("_pv div _pn").cast("double"))
    b = g.select("symbol", "batch_id", "trailing_mean_volume", F.explode("_bars").alias("b")).select(
        "symbol", "batch_id", "b.*", "trailing_mean_volume")
    ratio = F.when(F.col("trailing_mean_volume") > 0, F.col("volume") / F.col("trailing_mean_volume"))
    return (b.where(F.col("volume") > F.lit(multiple) * F.col("trailing_mean_volume"))
            .withColumn("ratio", ratio)
            .select("symbol", "batch_id", "rank", "timestamp_text", "volume", "trailing_mean_volume", "ratio",
                    "topic", "partition", "offset"))
