"""The archive of all topics on reruns, and risk figures against plain arithmetic."""

import statistics
from datetime import datetime, timezone

import pytest
from barsignals.plans import jobs

RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def test_archive_adds_only_new_records(spark, tmp_path):
    def record(topic, offset, value, day=1):
        return topic, 0, offset, datetime(2024, 1, day, 23, 59, 59, 999999, tzinfo=timezone.utc), None, value

    old = [record("prices", 3, b"abc"), record("prices", 3, b"abc"), record("prices", 6, None), record("PRICES", 3, b"x")]
    new = [record("prices", 5, b"de"), record("prices", 7, b"f", day=2)]
    for name, rows in ("first", old), ("second", old + new):
        for table in "price_records", "stat_records", "summary_records":
            kept = rows if table == "price_records" else []
            spark.createDataFrame(kept, RECORD).write.parquet(str(tmp_path / name / f"{table}.parquet"))
    out = str(tmp_path / "archive")

    def manifest(name):
        rows = jobs.archive_topics(spark, str(tmp_path / name), out).collect()
        return sorted((r["topic"], r["arrival_date"].day, *r[4:]) for r in rows)

    first = [("PRICES", 1, 1, 3, 3, 0, 1), ("prices", 1, 2, 3, 6, 2, 3)]
    assert manifest("first") == first
    assert manifest("first") == first
    grown = [("PRICES", 1, 1, 3, 3, 0, 1), ("prices", 1, 3, 3, 6, 1, 5), ("prices", 2, 1, 7, 7, 0, 1)]
    assert manifest("second") == grown
    # A run on the older records takes nothing away.
    assert manifest("first") == grown
    held = spark.read.parquet(f"{out}/records")
    assert held.count() == 5 and held.where("offset = 6").first()["value"] is None
