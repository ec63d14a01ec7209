"""Operators on small hand-built records, checked against plain-Python versions of the same rules.

All records here are made up for the tests: symbols, prices and arrival
times are invented, and some values are deliberately malformed.
"""

from __future__ import annotations

import datetime
import json
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsignals.operators import batches, decode
from barsignals.operators.bars import daily_bars
from barsignals.operators.reports import signals_with_history
from barsignals.operators.sequence import arrival_chunk, number_in_order, running_sum
from barsignals.sources.topics import read_table

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = datetime.datetime(2024, 3, 1, 9, 0, 0)


def _records(spark, rows):
    """rows: (key text or None, value text or None, topic, partition, offset, seconds after T0)."""
    data = [(None if k is None else k.encode(), None if v is None else v.encode(), t, p, o,
             T0 + datetime.timedelta(seconds=s)) for k, v, t, p, o, s in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def _bar(ts, o, h, lo, c, v, quoted=True):
    q = (lambda x: str(x)) if quoted else (lambda x: x)
    return json.dumps({"timestamp": ts, "open": q(o), "high": q(h), "low": q(lo), "close": q(c), "volume": q(v)})


def test_decode_flags_and_coerces(spark):
    rows = [
        ("AAA", _bar("2024-01-02", 1.5, 2, 1, 1.75, 100), "prices", 0, 0, 0),
        ("AAA", _bar("2024-01-03", 1, 2, 1, 2, 50, quoted=False), "prices", 0, 1, 1),
        ("AAA", '{"timestamp":"2024-01-04","open":"x","high":null,"low":" 3 ","close":"1e1","volume":"7.9"}',
         "prices", 0, 2, 2),
        ("AAA", '{"timestamp":"2024-01-05","open":1,"high":1,"low":1,"close":1}', "prices", 0, 3, 3),
        ("AAA", '[1,2,3]', "prices", 0, 4, 4),
        ("AAA", '{"timestamp":"2024-01-06"', "prices", 0, 5, 5),
        (None, _bar("2024-01-07", 1, 1, 1, 1, 1), "prices", 0, 6, 6),
        ("AAA", None, "prices", 0, 7, 7),
        ("AAA", _bar("2024-01-02", 1.5, 2, 1, 1.75, 100), "prices", 0, 0, 0),   # a whole copy of offset 0
        ("AAA", '{"timestamp":1,"open":1,"high":1,"low":1,"close":1,"volume":1} trailing', "prices", 0, 8, 8),
    ]
    out = decode.decode_prices(_records(spark, rows)).orderBy("offset").toPandas()
    assert out["offset"].tolist() == list(range(9))
    assert out["is_valid"].tolist() == [True, True, True, False, False, False, False, False, False]
    assert out.loc[0, ["open", "high", "low", "close", "volume"]].tolist() == [1.5, 2.0, 1.0, 1.75, 100]
    assert out.loc[1, ["open", "close", "volume"]].tolist() == [1.0, 2.0, 50]
    assert out.loc[2, ["open", "high", "low", "close", "volume"]].tolist() == [0.0, 0.0, 3.0, 10.0, 7]
    assert out.loc[3, "timestamp_text"] is None and pd.isna(out.loc[3, "open"])

    q = decode.quarantine_prices(_records(spark, rows)).orderBy("offset").toPandas()
    assert q["reason"].tolist() == ["missing_field", "not_object", "not_json", "null_key", "null_value", "not_json"]
    assert list(q.loc[0, "missing"]) == ["volume"]


def _plain_numbering(pdf, keys, order, drop_copies):
    pdf = pdf.sort_values(keys + order, kind="mergesort")
    if drop_copies:
        pdf = pdf.drop_duplicates(keys + order)
    pdf = pdf.copy()
    pdf["rank"] = pdf.groupby(keys, dropna=False).cumcount()
    return pdf


@pytest.mark.parametrize("drop_copies", [False, True])
def test_number_in_order_matches_a_plain_sort_under_a_hot_key(spark, drop_copies):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # One key holds most rows; arrival seconds repeat, so ties fall to the later order columns.
        key = "HOT" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        rows.append((key, rng.randint(0, 1800), rng.randint(0, 3), rng.randint(0, 40)))
    pdf = pd.DataFrame(rows, columns=["k", "s", "p", "o"])
    df = spark.createDataFrame(pdf).withColumn("ts", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("s")))
    got = number_in_order(df, ["k"], ["ts", "p", "o"], arrival_chunk("ts"), "rank", drop_copies=drop_copies)
    got = got.select("k", "s", "p", "o", "rank").toPandas()
    expected = _plain_numbering(pdf, ["k"], ["s", "p", "o"], drop_copies)
    # Rows tied in every order column are interchangeable, so compare sorted (key, order columns, rank) rows.
    cols = ["k", "s", "p", "o", "rank"]

    def canon(frame):
        frame = frame[cols].fillna({"k": "<null>"}).astype({"rank": "int64"})
        return frame.sort_values(cols).reset_index(drop=True)

    pd.testing.assert_frame_equal(canon(got), canon(expected), check_dtype=False)


def test_running_sum_matches_cumsum(spark):
    rng = random.Random(9)
    rows = [(k, i, rng.randint(-5, 20)) for k in ("x", "y") for i in range(5000 if k == "x" else 37)]
    pdf = pd.DataFrame(rows, columns=["k", "i", "v"])
    got = running_sum(spark.createDataFrame(pdf), ["k"], "i", "v", "total", block=100).toPandas()
    got = got.sort_values(["k", "i"]).reset_index(drop=True)
    assert got["total"].tolist() == pdf.groupby("k")["v"].cumsum().tolist()


def _plain_signals(rows, size=5, threshold=0.01):
    """The flagship's rules written out record by record."""
    seen, bars = set(), {}
    for k, v, topic, part, off, sec in rows:
        if (topic, part, off) in seen:
            continue
        seen.add((topic, part, off))
        if topic.lower() != "prices" or k is None or v is None:
            continue
        try:
            obj = json.loads(v)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not {"timestamp", "open", "high", "low", "close", "volume"} <= obj.keys():
            continue
        nums = [float(obj[f]) for f in ("high", "low", "open", "close")]
        bars.setdefault(k, []).append(((sec, topic, part, off), obj["timestamp"], nums, int(float(obj["volume"]))))
    out = {}
    for sym, bs in bars.items():
        bs.sort(key=lambda b: b[0])
        prev = 0.0
        for b in range(0, len(bs), size):
            chunk = bs[b:b + size]
            n = len(chunk)
            means = [sum(c[2][j] for c in chunk) / n for j in range(4)]
            total = sum(c[3] for c in chunk)
            vol = float(abs(total) // n * (1 if total >= 0 else -1))
            s = vol * sum(means) / 4.0
            diff = s - prev
            if vol == 0:
                delta = math.inf if diff > 0 else -math.inf if diff < 0 else math.nan
            else:
                delta = diff / (100.0 * vol)
            pos = "hold" if math.isnan(delta) else "sell" if delta > threshold else "buy" if delta < -threshold else "hold"
            out[(sym, b // size)] = (chunk[-1][1], chunk[-1][2][3], s, delta, pos)
            prev = s
    return out


def test_flagship_matches_plain_rules_on_odd_records(spark):
    rng = random.Random(21)
    rows, offsets = [], {}

    def send(sym, value, topic="prices", part=None, sec=None):
        part = rng.randint(0, 2) if part is None else part
        off = offsets.get((topic, part), 0)
        offsets[(topic, part)] = off + 1
        rows.append((sym, value, topic, part, off, rng.randint(0, 7200) if sec is None else sec))

    for i in range(400):
        sym = "HOT" if i % 3 else rng.choice(["AAA", "BBB", "hot"])
        send(sym, _bar(f"2024-01-{1 + i % 28:02d}", rng.uniform(1, 9), rng.uniform(9, 12), rng.uniform(0.5, 1),
                       rng.uniform(1, 9), rng.choice([0, rng.randint(1, 10_000)]), quoted=rng.random() < 0.5))
    send("AAA", '{"timestamp":"2024-02-01","open":1}')                 # missing names: dropped
    send("BBB", "not json at all")                                       # not JSON: dropped
    send(None, _bar("2024-02-02", 1, 1, 1, 1, 1))                        # no key: dropped
    send("AAA", _bar("2024-02-03", 1, 2, 1, 1, 5), topic="PRICES")       # other case of the topic: kept
    send("AAA", _bar("2024-02-04", 1, 2, 1, 1, 5), topic="prices-eu")    # another topic: not read
    rows += rng.sample(rows, 30)                                         # whole copies of records
    rows.append(("HOT", rows[0][1], rows[0][2], 7, 0, rows[0][5]))       # a resend: same bytes, new offset

    got = signals_with_history(_records(spark, rows)).toPandas()
    expected = _plain_signals(rows)
    assert len(got) == len(expected)
    for r in got.itertuples():
        ts, close, s, delta, pos = expected[(r.symbol, r.batch_id)]
        assert (r.last_timestamp, r.position) == (ts, pos)
        assert r.last_close == pytest.approx(close) and r.statistic == pytest.approx(s)
        if math.isnan(delta):
            assert math.isnan(r.delta_percentage)
        else:
            assert r.delta_percentage == pytest.approx(delta)


def test_repartitioning_the_input_changes_nothing(spark, small):
    records = spark.read.parquet(f"{small}/price_records.parquet")
    a = signals_with_history(records).select("symbol", "batch_id", "position", "statistic")
    b = signals_with_history(records.repartition(13, "offset")).select("symbol", "batch_id", "position", "statistic")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_adding_a_symbol_leaves_the_others_unchanged(spark):
    base = [("AAA", _bar(f"2024-01-{d:02d}", 1, 2, 1, 1 + d, 10 * d), "prices", 0, d, d) for d in range(1, 13)]
    extra = [("ZZZ", _bar(f"2024-01-{d:02d}", 5, 6, 4, 5, 3), "prices", 1, d, d) for d in range(1, 9)]
    a = batches.summarise_topics(_records(spark, base)).toPandas().sort_values("batch_id").reset_index(drop=True)
    b = batches.summarise_topics(_records(spark, base + extra)).toPandas()
    b = b[b["symbol"] == "AAA"].sort_values("batch_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b[a.columns])


def test_bar_gaps_count_weekdays_between_bar_dates(spark):
    from barsignals.operators.bars import bar_gaps

    dates = {
        "AAA": ["2024-03-01", "2024-03-04", "2024-03-05", "2024-03-08", "2024-03-18", "2024-3-20"],  # Fri, Mon, ...
        "BBB": ["2024-03-02", "2024-03-03"],                                    # a weekend only: no gap
        "CCC": ["2023-12-29", "2024-01-02", "2024-01-02", "2024-01-02 10:30"],  # the same day three times
    }
    rows, off = [], 0
    for sym, ds in dates.items():
        for d in ds:
            rows.append((sym, _bar(d, 1, 2, 1, 1, 10), "prices", 0, off, off))
            off += 1
    rows.append(("AAA", _bar("2024-03-12", 1, 2, 1, 1, 10), "quotes", 0, off, off))  # not a price topic
    rows.append(("AAA", '{"timestamp":"2024-03-13"}', "prices", 0, off + 1, off + 1))  # invalid message
    got = bar_gaps(_records(spark, rows)).toPandas()

    def plain(sym):
        days = sorted({pd.Timestamp(d[:10].replace("-3-", "-03-")).date() for d in dates[sym]})
        out = []
        for a, b in zip(days, days[1:]):
            n = int(pd.bdate_range(a + datetime.timedelta(days=1), b - datetime.timedelta(days=1)).size)
            if n > 0:
                out.append((sym, a, b, (b - a).days, n))
        return out

    expected = sorted(plain("AAA") + plain("BBB") + plain("CCC"))
    actual = sorted(tuple(r) for r in got[["symbol", "previous_date", "bar_date", "calendar_days",
                                          "missing_weekdays"]].itertuples(index=False))
    assert actual == expected
    assert [r[4] for r in expected] == [2, 5, 1, 1]


def test_volume_spikes_match_plain_rule(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        sym = "HOT" if i % 3 else rng.choice(["a", "b"])
        volume = rng.choice([0, 10, 12, 100, 400, -5]) if i % 7 else 10_000
        rows.append((sym, _bar(f"2024-01-{1 + i % 28:02d}", 1, 2, 1, 1, volume), "prices", i % 4, i, i // 2))
    rows.append(rows[10])                                                  # a whole copy
    records = _records(spark, rows)
    got = batches.volume_spikes(records).toPandas()

    seq = batches.sequenced_bars(records).select("symbol", "rank", "volume", "offset").toPandas()
    seq["batch_id"] = seq["rank"] // 5
    sums = seq.groupby(["symbol", "batch_id"])["volume"].agg(["sum", "count"]).reset_index()
    sums["mean"] = [float(math.trunc(s / n)) if abs(s) < 2**52 else None for s, n in zip(sums["sum"], sums["count"])]
    prev = sums.assign(batch_id=sums["batch_id"] + 1)[["symbol", "batch_id", "mean"]]
    joined = seq.merge(prev, on=["symbol", "batch_id"])
    expected = joined[joined["volume"] > 3.0 * joined["mean"]]
    assert sorted(got["offset"].tolist()) == sorted(expected["offset"].tolist())
    assert len(got) > 0
    by_offset = got.set_index("offset")
    for r in expected.itertuples():
        assert by_offset.loc[r.offset, "trailing_mean_volume"] == r.mean


def test_text_after_a_json_object_is_not_json(spark):
    good = '{"timestamp":"2019-04-08","open":"4","high":"4","low":"4","close":"4","volume":"1"}'
    values = [good, good + " ", good + "]", good + "] tail", good + ",", good + "} x", good + ',"x":1']
    records = _records(spark, [("k", v, "prices", 0, i, i) for i, v in enumerate(values)])
    valid = {r["offset"] for r in decode.decode_prices(records).where("is_valid").collect()}
    reasons = {r["offset"]: r["reason"] for r in decode.quarantine_prices(records).collect()}
    assert valid == {0, 1}
    assert reasons == {i: "not_json" for i in range(2, len(values))}


def test_volumes_beyond_bigint_stop_no_other_bar(spark):
    def bar(volume: int) -> str:
        return f'{{"timestamp":"2019-04-08","open":4,"high":4,"low":4,"close":4,"volume":{volume}}}'

    volumes = [("a", 2**62), ("a", 2**62), ("b", 3), ("b", 4)]
    bars = daily_bars(_records(spark, [(s, bar(v), "prices", 0, i, i) for i, (s, v) in enumerate(volumes)])).collect()
    assert {r["symbol"]: r["volume"] for r in bars} == {"a": None, "b": 7}


def test_signals_read_their_input_once(spark, small):
    signals = signals_with_history(read_table(spark, small, "price_records"))
    assert signals.count() > 0
    signals.collect()
    plan = signals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    optimised = signals._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert all("Generate explode" in line for line in optimised if "from_json" in line)
