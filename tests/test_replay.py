"""Replaying stored records: arrival order, the bound for each trigger, and going on after a stop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from barsignals.sources.topics import TOPIC_SCHEMA
from barsignals.streaming import jobs


def made_up_records(spark, seconds: list[float | None]):
    """Made-up records, one for each arrival second, the last one stored twice."""
    at = [None if s is None else datetime(2024, 1, 1) + timedelta(seconds=s) for s in seconds]
    rows = [(None if i % 7 == 0 else b"k", None if i % 5 == 0 else b"\xff%d" % i, f"t{i % 2}", 0, i, t) for i, t in enumerate(at)]
    return spark.createDataFrame([*rows, *rows[-1:]], TOPIC_SCHEMA)


def test_a_stopped_replay_goes_on_without_repeats(spark, tmp_path, monkeypatch):
    records = made_up_records(spark, [None, 3, 1, 2, 2, 2, 9, 4, None, 5, 70, 8])
    log, checkpoint = f"{tmp_path}/log", f"{tmp_path}/checkpoint"
    write = jobs.epoch_log

    def failing(path: str):
        def store(rows, epoch: int) -> None:
            if path == log and epoch == 2:
                raise RuntimeError("made-up failure of the third trigger")
            write(path)(rows, epoch)
        return store

    monkeypatch.setattr(jobs, "epoch_log", failing)
    with pytest.raises(Exception, match="made-up failure"):
        jobs.replay_records(records, log, checkpoint, 3)
    before = jobs.replayed_records(spark, log).collect()
    assert 0 < len(before) < 12
    monkeypatch.setattr(jobs, "epoch_log", write)
    for _ in range(2):   # the second time there is nothing left to send
        jobs.replay_records(records, log, checkpoint, 3)
        found = jobs.replayed_records(spark, log)
        sent = found.select("key", "value", *["topic", "partition", "offset"], F.col("arrived_at").alias("timestamp"))
        assert found.count() == 12 and sent.exceptAll(records.distinct()).count() == 0
        assert set(before) <= set(found.collect())
