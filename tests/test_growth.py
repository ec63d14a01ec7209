"""How work is dealt out as tables grow: triggers follow slices, and busy keys and topics are spread over tasks."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsignals.operators import hygiene, reports
from barsignals.sources.topics import TOPIC_SCHEMA
from barsignals.streaming import carried, jobs


def made_up_prices(spark, symbols: int, each: int):
    """Made-up price messages, one a second, of several symbols in turn."""
    value = lambda i: json.dumps({"timestamp": "t", "open": i % 7 + 1, "high": 9, "low": 1, "close": i % 5 + 1, "volume": i % 11 + 1}).encode()
    rows = [(b"s%d" % (i % symbols), value(i), "prices", 0, i, datetime(2024, 1, 1) + timedelta(seconds=i)) for i in range(symbols * each)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


@pytest.fixture
def settings(spark):
    """Sets session options for one test."""
    before = {}

    def put(name: str, value: str) -> None:
        before[name] = spark.conf.get(name)
        spark.conf.set(name, value)

    yield put
    for name, value in before.items():
        spark.conf.set(name, value)


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_bars_are_dealt_out_once_for_all_batch_sizes(spark):
    prices = made_up_prices(spark, 2, 450)
    sweep = reports.batch_size_sweep(prices)
    assert not [x for x in plan_of(sweep) if "hashpartitioning" in x and "batch_id" in x]
    counts = reports.signal_counts(reports.signals_with_history(prices)).select("symbol", "batches", "sells", "buys", "holds")
    assert sorted(sweep.where("n = 5").select(*counts.columns).collect()) == sorted(counts.collect())
    assert {(r["n"], r["batches"]) for r in sweep.collect()} == {(1, 450), (2, 225), (5, 90), (10, 45), (20, 23)}


def test_sanity_checks_read_each_number_once(spark):
    violations = hygiene.bar_sanity(made_up_prices(spark, 1, 5))
    assert not [x for x in plan_of(violations) if "Filter" in x and "[high]" in x]
    assert violations.count() == 0


def test_a_record_is_compared_with_ranges_near_its_offset_only(spark):
    every_other = spark.range(5000).selectExpr("'t' AS topic", "0 AS partition", "2 * id AS first", "2 * id AS last")
    records = spark.range(11_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    new = carried.unseen(records, every_other)
    assert [x for x in plan_of(new) if "Join" in x and "_block" in x]
    assert {r["offset"] for r in new.collect()} == {*range(1, 10_000, 2), *range(10_000, 11_000)}


def test_rows_that_a_trigger_keeps_in_memory_take_few_partitions(spark, tmp_path):
    made_up_prices(spark, 3, 10).coalesce(1).write.parquet(f"{tmp_path}/in/a")
    parts = []

    def keep(batch, epoch: int) -> None:
        rows = batch.distinct().persist()
        parts.append(rows.rdd.getNumPartitions())
        rows.unpersist()

    jobs.run(jobs.read_topic_files(spark, f"{tmp_path}/in/*"), f"{tmp_path}/checkpoint", sink=keep)
    assert parts == [1]


def test_lines_of_one_large_file_are_dealt_out_before_they_are_parsed(spark, tmp_path, monkeypatch):
    # Made-up history lines with prices that don't compress well.
    line = "concat_ws(',', date_add(date'2000-01-03', cast(id % 9000 as int)), rand(1), rand(2), rand(3), rand(4), id, rand(5))"
    lines = spark.range(30_000).selectExpr("'a.csv' AS file_name", "id + 1 AS line_no", f"{line} AS line")
    lines.coalesce(1).write.parquet(f"{tmp_path}/in/a")
    parsed, ingest = [], jobs.ingest.ingest

    def parse(rows):
        parsed.append(rows.rdd.getNumPartitions())
        return ingest(rows)

    monkeypatch.setattr(jobs.ingest, "ingest", parse)
    jobs.price_ingest(spark.readStream.schema(jobs.QUOTE_SCHEMA).parquet(f"{tmp_path}/in/*"), f"{tmp_path}/log", f"{tmp_path}/checkpoint")
    assert len(parsed) == 1 and parsed[0] > 1
    assert jobs.ingested_prices(spark, f"{tmp_path}/log").count() == 30_000


def test_state_before_the_first_trigger_is_known_to_be_empty(spark):
    state = carried.state_before(spark, "", 0, carried.OPEN)
    assert not [x for x in plan_of(state) if "ExistingRDD" in x]
    assert state.schema == spark.createDataFrame([], carried.OPEN).schema and state.count() == 0


def test_a_bars_date_is_worked_out_once(spark):
    # Made-up messages: bar dates as they may come, a missing one, a message without a symbol and one that isn't JSON.
    texts = ["2024-01-09 16:00", "24-1-9", "0000-00-00", "9999-99-99", "2024-01-091", "Jan 9", "", None]
    values = [json.dumps({"timestamp": t, "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1}) for t in texts]
    rows = [(b"a", v.encode(), "prices", 0, i, datetime(2024, 1, 1)) for i, v in enumerate([*values, "{"])]
    dated = jobs.dated_bars(spark.createDataFrame([*rows, (None, *rows[0][1:4], 9, rows[0][5])], TOPIC_SCHEMA))
    assert not [x for x in plan_of(dated) if "Filter" in x and "add_months" in x]
    found = dated.select("offset", F.col("bar_date").cast("string"), F.col("window_start").isNotNull()).collect()
    assert sorted(map(tuple, found)) == [(0, "2024-01-09", True), (1, "0024-01-09", True), (2, "-0001-11-30", True), (3, "+10007-06-07", True)]


def test_offsets_are_dealt_out_by_blocks_only(spark):
    # An offset that comes twice, a gap, and a topic without a name.
    rows = [("t", 0, 1), ("t", 0, 2), ("t", 0, 2), ("t", 0, 3), ("t", 0, 5), (None, 0, 1)]
    found = carried.offset_ranges(carried.no_rows(spark, carried.SEEN), spark.createDataFrame(rows, "topic string, partition int, offset bigint"))
    assert not [x for x in plan_of(found) if "hashpartitioning" in x and "offset" in x]
    assert sorted(map(tuple, found.collect()), key=str) == [("t", 0, 1, 3), ("t", 0, 5, 5), (None, 0, 1, 1)]
