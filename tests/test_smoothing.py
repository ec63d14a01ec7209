"""Exponentially weighted averages against the plain recurrence."""

import random

import pytest

from barsignals.operators.reports import ewma
from barsignals.plans import jobs


def recurrence(values, weight):
    out = values[:1]
    for x in values[1:]:
        out.append(weight * x + (1 - weight) * out[-1])
    return out


@pytest.mark.parametrize("weight", [0.05, 0.2, 0.9, 1.0])
def test_average_over_many_blocks(spark, weight):
    rng = random.Random(7)
    # The first value of "b" is so large that it still counts many hundred steps later.
    series = {None: [float(i % 7) for i in range(2500)], "a": [rng.uniform(0, 9) for _ in range(5000)], "b": [1e120] + [rng.uniform(0, 9) for _ in range(3000)], "c": [4.0]}
    rows = [(k, i, x) for k, xs in series.items() for i, x in enumerate(xs)]
    got = ewma(spark.createDataFrame(rows, "k string, i long, x double"), ["k"], "i", "x", "e", weight).orderBy("k", "i").collect()
    expected = [e for xs in series.values() for e in recurrence(xs, weight)]
    assert [r["e"] for r in got] == pytest.approx(expected, rel=1e-9)


def test_statistics_are_smoothed_in_batch_order(spark, small):
    rows = jobs.ewma_statistic(spark, small).orderBy("symbol", "batch_id").collect()
    symbols = {}
    for r in rows:
        symbols.setdefault(r["symbol"], []).append(r)
    assert rows
    for batches in symbols.values():
        assert [r["batch_id"] for r in batches] == list(range(len(batches)))
        assert [r["ewma"] for r in batches] == pytest.approx(recurrence([r["statistic"] for r in batches], 0.2), rel=1e-9)
