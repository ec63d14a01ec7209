"""Jobs that publish, merge or write lines leave each row once in their folder, also when started again."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from barsignals.plans import jobs
from barsignals.sources.history import read_quote_lines
from barsignals.sources.outputs import append_new, publish


@pytest.mark.parametrize("job, stored", [
    (jobs.summarise_price_topics, "topics"), (jobs.ingest_price_files, "topics"), (jobs.ingest_price_files_strict, "topics"),
    (jobs.summarise_per_consumer, "topics"), (jobs.upsert_bar_store, "versions"), (jobs.committed_positions, "commits")])
def test_a_second_run_on_the_same_folder_adds_nothing(spark, small, tmp_path, job, stored):
    first = job(spark, small, str(tmp_path)).toPandas()
    rows = spark.read.parquet(f"{tmp_path}/{stored}").count()
    again = job(spark, small, str(tmp_path)).toPandas()
    assert len(first) == len(again) > 0
    assert spark.read.parquet(f"{tmp_path}/{stored}").count() == rows


def test_stats_topic_holds_keyed_messages_and_the_quarantine_the_rest(spark, small, tmp_path):
    summaries = {(r["symbol"], r["last_close"]) for r in jobs.summarise_price_topics(spark, small, str(tmp_path)).collect()}
    topic = spark.read.parquet(f"{tmp_path}/topics").where("topic = 'stats'").collect()
    assert {(bytes(r["key"]).decode(), json.loads(bytes(r["value"]))["lastClose"]) for r in topic} == summaries
    bad = jobs.decode_price_records(spark, small).where(~F.col("is_valid") & (F.lower("topic") == "prices")).count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == bad > 0


def test_half_filled_batches_are_replaced_when_more_records_come(spark, small, tmp_path):
    # The first run sees the records of the first weeks, the second one all of them.
    records = spark.read.parquet(f"{small}/price_records.parquet")
    middle = records.agg(F.timestamp_seconds(F.avg(F.unix_seconds("timestamp")))).first()[0]
    for name, part in {"half": records.where(F.col("timestamp") < F.lit(middle)), "whole": records}.items():
        part.write.parquet(f"{tmp_path}/{name}/price_records.parquet")
        grown = jobs.summarise_price_topics(spark, f"{tmp_path}/{name}", f"{tmp_path}/grown")
    at_once = jobs.summarise_price_topics(spark, f"{tmp_path}/whole", f"{tmp_path}/at-once")
    assert grown.exceptAll(at_once).count() == 0 and at_once.exceptAll(grown).count() == 0
    versions = spark.read.parquet(f"{tmp_path}/grown/topics")
    replaced = versions.groupBy("key", "batch_id").count().where("count > 1").count()
    assert 0 < replaced < at_once.count() and versions.count() == at_once.count() + replaced


def test_append_new_takes_null_ids_as_equal_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1), (2, 2)], "id int, v int")
    assert append_new(rows.where("v > 2"), str(tmp_path / "t"), ["id"]).count() == 0
    assert append_new(rows.where("v = 1"), str(tmp_path / "t"), ["id"]).count() == 1
    assert sorted(r["v"] for r in append_new(rows, str(tmp_path / "t"), ["id"]).collect()) == [1, 2]
    none = rows.where("v > 2").select(F.lit("a").alias("symbol"), F.lit("{}").alias("value"), "id")
    assert publish(none, str(tmp_path / "topics"), "stats", ["id"]).count() == 0


def test_signal_lines_are_text_files(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, label: str(tmp_path / label))
    signals = jobs.advise_stats_topic(spark, small).collect()
    lines = [x for f in glob.glob(f"{tmp_path}/advise_stats_topic/lines/part-*") for x in open(f).read().splitlines()]
    assert len(lines) == len(signals) > 0
    assert {x.split(",")[1] for x in lines} == {r["symbol"] for r in signals}


def test_history_files_keep_names_and_line_numbers(spark, tmp_path):
    # Made-up lines: a byte-order mark, three kinds of line ends, empty lines, a name with blanks and signs.
    (tmp_path / "hist").mkdir()
    (tmp_path / "hist" / "a b+c%.csv").write_bytes("﻿Date\r\n\r\nx\ry\n\nlast".encode())
    (tmp_path / "long.csv").write_bytes("".join(f"{i}\n" for i in range(1, 40_001)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_quote_lines(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    long = got[got["file_name"] == "long.csv"]
    assert (long["line"].astype(int) == long["line_no"]).all() and len(long) == 40_000
    odd = got[got["file_name"] == "hist/a b+c%.csv"].sort_values("line_no")
    assert list(odd["line"]) == ["Date", "", "x", "y", "", "last"] and list(odd["line_no"]) == [1, 2, 3, 4, 5, 6]


def test_three_stages_give_the_signals_of_their_files(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, label: str(tmp_path / label))
    found = jobs.three_stage_run(spark, small)
    files = jobs.trading_signals_from_files(spark, small).withColumnRenamed("batch_id", "poll_id")
    single = files.groupBy("symbol").agg(F.count_distinct("file_name").alias("n")).where("n = 1").select("symbol")
    one_file = [df.join(single, "symbol").select(*found.columns) for df in (found, files)]
    assert one_file[0].count() > 0
    assert one_file[0].exceptAll(one_file[1]).count() == 0 and one_file[1].exceptAll(one_file[0]).count() == 0
    folder = f"{tmp_path}/three_stage_run"
    kept = jobs.quote_line_checks(spark, small).where("kept").count()
    assert spark.read.parquet(f"{folder}/prices").where("topic = 'prices'").count() == kept
    assert spark.read.parquet(f"{folder}/stats").where("topic = 'stats'").count() == found.count() == spark.read.text(f"{folder}/lines").count()
