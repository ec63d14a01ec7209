"""What streams store, trigger by trigger: batches once they are full, late records counted, repeated ones not."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from barsignals.operators.batches import roll_up_polls
from barsignals.sources.topics import TOPIC_SCHEMA
from barsignals.streaming import carried, jobs


def arrive(spark, folder: str, name: str, topic: str, offsets: range, start: int) -> None:
    """Made-up price messages of one symbol, one for each second from `start` on, as a file of the stream's folder."""
    number = lambda o: json.dumps({"timestamp": f"{topic}{o}", "open": 1, "high": 1, "low": 1, "close": o, "volume": 10})
    rows = [(b"k", number(o).encode(), topic, 0, o, pd.Timestamp(start + o, unit="s").to_pydatetime()) for o in offsets]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_offsets_become_one_range_when_none_is_missing(spark):
    table = lambda *offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
    none = spark.createDataFrame([], carried.SEEN)
    ranges = lambda df: sorted((r["first"], r["last"]) for r in df.collect())
    first = carried.offset_ranges(none, table(0, 1, 2, 2, 5, 99_999, 100_000))
    assert ranges(first) == [(0, 2), (5, 5), (99_999, 100_000)]
    assert sorted(r["offset"] for r in carried.unseen(table(1, 3, 4, 5, 6), first).collect()) == [3, 4, 6]
    assert ranges(carried.offset_ranges(first, table(*range(3, 5), *range(6, 99_999)))) == [(0, 100_000)]


def test_only_a_symbols_own_bars_close_its_weeks(spark):
    def bars(start: int, *rows: tuple) -> DataFrame:
        """Made-up messages of one partition: symbol and bar date, the price being the day of the month."""
        value = lambda day: json.dumps({"timestamp": day, "open": 1, "high": 1, "low": 1, "close": int(day[-2:]), "volume": 10}).encode()
        made = [(s.encode(), value(day), "prices", 0, i, pd.Timestamp(i, unit="s").to_pydatetime()) for i, (s, day) in enumerate(rows, start)]
        return jobs.dated_bars(spark.createDataFrame(made, TOPIC_SCHEMA))

    def weeks(found: DataFrame) -> list[tuple]:
        return sorted((r["symbol"], str(r["window_start"]), r["n_bars"], r["last"]["close"], r["closed"]) for r in found.collect())

    none = spark.createDataFrame([], carried.WEEKS)
    # 2024-01-01 is a Monday. Symbol b is months ahead of a.
    first = carried.next_weeks(bars(0, ("a", "2024-01-02"), ("b", "2024-01-02"), ("b", "2024-06-03"), ("a", "2024-01-08")), none, 1)
    assert weeks(first) == [("a", "2024-01-01", 1, 2, False), ("a", "2024-01-08", 1, 8, False), ("b", "2024-01-01", 1, 2, True),
                            ("b", "2024-06-03", 1, 3, False)]
    left = first.where("not closed").drop("closed")
    then = carried.next_weeks(bars(4, ("a", "2024-01-03"), ("b", "2024-01-04"), ("a", "2024-01-09")), left, 1)
    assert weeks(then) == [("a", "2024-01-01", 2, 3, True), ("a", "2024-01-08", 2, 9, False), ("b", "2024-06-03", 1, 3, False)]
