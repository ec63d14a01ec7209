"""Latency and loss of stats messages, market breadth and the backtest, against plain rules on made-up rows."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict

import pytest

from barsignals.operators.advice import backtest
from barsignals.operators.bars import market_breadth
from barsignals.operators.delivery import lost_stats, signal_latency
from barsignals.operators.messages import stats_message
from tests.test_operators import _bar, _records

NAMES = ["lastTimestamp", "meanHigh", "meanLow", "meanOpen", "meanClose", "meanVolume", "lastClose"]


def _stats(text, value=1.0):
    return json.dumps(dict(zip(NAMES, [text, *[value] * 6])))


def test_latency_matches_plain_rule(spark):
    rng = random.Random(5)
    bars = [(rng.choice("ab"), rng.choice(["d1", "d2", None]), rng.randrange(100)) for _ in range(80)]
    sent = [(rng.choice("abc"), rng.choice(["d1", "d2", "d3", None]), rng.randrange(120)) for _ in range(60)]
    got = signal_latency(
        _records(spark, [(s, _bar(t, 1, 1, 1, 1, 1), "prices", 0, i, at) for i, (s, t, at) in enumerate(bars)]),
        _records(spark, [(s, _stats(t), "live_stats", 0, i, at) for i, (s, t, at) in enumerate(sent)])).collect()
    firsts, unmatched, n = defaultdict(dict), defaultdict(int), defaultdict(int)
    for s, t, at in sent:
        n[s] += 1
        last = max((b for x, u, b in bars if x == s and u == t and t is not None and b <= at), default=None)
        if last is None:
            unmatched[s] += 1
        else:
            firsts[s][t, last] = min(firsts[s].get((t, last), at), at)
    assert {r["symbol"] for r in got} == set(n)
    for r in got:
        waits = sorted(at - last for (_, last), at in firsts[r["symbol"]].items())
        assert (r["messages"], r["unmatched"], r["batches"]) == (n[r["symbol"]], unmatched[r["symbol"]], len(waits))
        if waits:
            assert r["mean_seconds"] == pytest.approx(sum(waits) / len(waits)) and r["max_seconds"] == waits[-1]
            assert r["p95_seconds"] == waits[math.ceil(0.95 * len(waits)) - 1]
        else:
            assert r["mean_seconds"] is None and r["p95_seconds"] is None


def test_lost_messages_are_found_and_sending_them_settles_it(spark):
    prices = _records(spark, [("a", _bar("d1", 1, 2, 3, 4, 5), "prices", 0, 0, 1), ("a", _bar("d2", 1, 2, 3, 4, 5), "prices", 0, 1, 11),
                              ("a", _bar(None, 0, 0, 0, 0, 0), "PRICES", 0, 2, 21), ("a", _bar("d4", 7, 7, 7, 7, 7), "prices", 0, 3, 31)])
    sent = [("a", _stats("d2", 9.0), "live_stats", 0, 0, 12), ("a", _stats(None, 0), "live_stats", 0, 1, 22),
            ("a", _stats("d4", 7 * (1 + 5e-10)), "live_stats", 0, 2, 32), ("a", _stats("d1", 4.0), "live_stats", 0, 3, 0)]
    lost = lost_stats(prices, _records(spark, sent))
    assert {(r["last_timestamp"], r["problem"]) for r in lost.collect()} == {("d1", "missing"), ("d2", "wrong")}
    again = [(r["symbol"], r["m"], "live_stats", 0, 10 + i, 99) for i, r in enumerate(lost.select("symbol", stats_message(lost).alias("m")).collect())]
    assert lost_stats(prices, _records(spark, sent + again)).count() == 0


def test_breadth_compares_with_the_previous_bar_however_old(spark):
    days = [("a", "2024-01-02", 5), ("a", "2024-01-09", 6), ("b", "2024-01-02", 5), ("b", "2024-01-03", 5), ("b", "2024-01-09", 4)]
    rows = market_breadth(_records(spark, [(s, _bar(d, 1, 9, 1, c, 1), "prices", 0, i, i) for i, (s, d, c) in enumerate(days)])).collect()
    assert {(str(r[0]), *r[1:]) for r in rows} == {("2024-01-02", 2, 0, 0, 0, 2), ("2024-01-03", 1, 0, 0, 1, 0), ("2024-01-09", 2, 1, 1, 0, 0)}


def test_backtest_matches_a_plain_walk(spark):
    rng = random.Random(3)
    signals = [("s", f, b, f"t{b}", float(rng.randrange(4)), rng.choice(["buy", "sell", "hold"])) for f in "xy" for b in range(40)]
    expected, held = set(), {}
    for _, f, b, _, close, position in signals:
        if position == "buy" and f not in held:
            held[f] = (b, close)
        elif position == "sell" and f in held:
            bought, paid = held.pop(f)
            expected.add((f, bought, b, close - paid, (close - paid) / paid if paid else None))
    expected |= {(f, b, None, None, None) for f, (b, _) in held.items()}
    got = backtest(spark.createDataFrame(signals, "symbol string, file_name string, batch_id bigint, last_timestamp string, last_close double, position string"))
    assert {(r["file_name"], r["buy_batch_id"], r["sell_batch_id"], r["profit"], r["return_rate"]) for r in got.collect()} == expected
