"""Column functions on hand-built values: number and date reading, CSV splitting, number spelling, the signal rule."""

from __future__ import annotations

import datetime
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barsignals.functions.numbers import double_text
from barsignals.functions.signals import delta_percentage, position, statistic
from barsignals.functions.text import (as_double, as_long, is_decimal, lenient_date, split_fields, strict_date,
                                       symbol_from_path, trim_space)


def _one_column(spark, values, type_, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_as_double_reads_decimals_and_zeroes_the_rest(spark):
    values = ["1.5", " 2 ", "-3.25e2", ".5", "7.", "+4", "abc", "", None, "1,5", "NaN", "inf", "1e400"]
    got = _one_column(spark, values, "string", as_double)
    assert got[:6] == [1.5, 2.0, -325.0, 0.5, 7.0, 4.0]
    assert got[6:12] == [0.0] * 6
    assert math.isinf(got[12])


def test_as_long_truncates_toward_zero(spark):
    values = ["42", "-42", "3.9", "-3.9", "1e3", "x", None, " 17 ", "99999999999999999999"]
    got = _one_column(spark, values, "string", as_long)
    assert got[:8] == [42, -42, 3, -3, 1000, 0, 0, 17]
    # Out of the long range: not readable as an integer, so 0.
    assert got[8] == 0


def test_is_decimal(spark):
    got = _one_column(spark, ["1", "1.0", "a", None, " 2.5 ", "--1"], "string", is_decimal)
    assert got == [True, True, False, False, True, False]


def test_lenient_date_rolls_over_and_reads_a_prefix(spark):
    values = ["2019-02-30", "2024-1-5", "2024-01-09 16:00", "2024-13-01", "x2024-01-01", "2024-01-012", None, "19-1-1"]
    got = _one_column(spark, values, "string", lenient_date)
    assert got == [datetime.date(2019, 3, 2), datetime.date(2024, 1, 5), datetime.date(2024, 1, 9),
                   datetime.date(2025, 1, 1), None, None, None, datetime.date(19, 1, 1)]


def test_strict_date_needs_a_real_calendar_date(spark):
    got = _one_column(spark, ["2024-02-29", "2023-02-29", "2024-1-5", "2024-01-09 16:00", None], "string", strict_date)
    assert got == [datetime.date(2024, 2, 29), None, None, None, None]


def test_split_fields_drops_trailing_empties_like_java(spark):
    values = ["a,b,,c,,", "a,b", ",,,", "", "\"x,y\",z", ",a"]
    got = _one_column(spark, values, "string", split_fields)
    assert got == [["a", "b", "", "c"], ["a", "b"], [], [""], ["\"x", "y\"", "z"], ["", "a"]]


def test_trim_and_symbol_from_path(spark):
    assert _one_column(spark, ["\t a \n", "b"], "string", trim_space) == ["a", "b"]
    paths = ["hist/AAPL.csv", "x/y/msft.CSV", "plain", "dir/file.csv.bak"]
    assert _one_column(spark, paths, "string", symbol_from_path) == ["AAPL", "msft", "plain", "file.csv.bak"]


def _java_spelling(x: float) -> str:
    """Shortest round-trip digits (Python's repr) laid out as Java's Double.toString does."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    exp10 = len(digits) - 1 + t.exponent
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            whole, frac = digits[:exp10 + 1].ljust(exp10 + 1, "0"), digits[exp10 + 1:]
        else:
            whole, frac = "0", "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac or '0'}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def test_double_text_matches_shortest_java_spelling(spark):
    rng = random.Random(11)
    values = [0.0, 1.0, 24.0, 0.0123, 1.370442e7, 1.5e-5, 9999999.0, 10000000.0, 0.001, 0.000999, 123456.789,
              -2.5, 1e21, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 100.0, 1e-3, float("nan"), float("inf"),
              float("-inf")]
    values += [rng.uniform(0, 100) for _ in range(200)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(200)]
    got = _one_column(spark, values, "double", double_text)
    expected = [_java_spelling(v) for v in values]
    bad = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not bad, bad[:10]


def _rule(spark, rows, threshold):
    df = spark.createDataFrame(rows, "cur double, prev double, vol double")
    d = delta_percentage(F.col("cur"), F.col("prev"), F.col("vol"))
    return [(r[0], r[1]) for r in df.select(d, position(d, threshold)).collect()]


def test_signal_rule_edges(spark):
    rows = [
        (300.0, 100.0, 1.0),    # delta 2.0 > t: a rise means sell
        (100.0, 300.0, 1.0),    # delta -2.0: buy
        (101.0, 100.0, 1.0),    # delta exactly 0.01: equality holds
        (99.0, 100.0, 1.0),     # delta exactly -0.01: holds
        (5.0, 1.0, 0.0),        # zero volume after a smaller statistic: +Infinity, sell
        (0.0, 5.0, 0.0),        # zero volume after a larger statistic: -Infinity, buy
        (0.0, 0.0, 0.0),        # zero volume, no change: NaN, hold
    ]
    got = _rule(spark, rows, 0.01)
    assert [p for _, p in got] == ["sell", "buy", "hold", "hold", "sell", "buy", "hold"]
    assert got[0][0] == pytest.approx(2.0) and got[2][0] == pytest.approx(0.01)
    assert got[4][0] == float("inf") and got[5][0] == float("-inf") and math.isnan(got[6][0])


def test_raising_the_threshold_only_turns_signals_into_hold(spark):
    rng = random.Random(5)
    rows = [(rng.uniform(0, 500), rng.uniform(0, 500), rng.choice([0.0, rng.uniform(0.1, 10)])) for _ in range(300)]
    low, high = _rule(spark, rows, 0.01), _rule(spark, rows, 0.5)
    for (_, a), (_, b) in zip(low, high):
        assert b == a or b == "hold"


def test_statistic_operand_order(spark):
    df = spark.createDataFrame([(10.0, 4.0, 2.0, 3.0, 5.0)], "v double, h double, l double, o double, c double")
    got = df.select(statistic(F.col("v"), F.col("h"), F.col("l"), F.col("o"), F.col("c"))).first()[0]
    assert got == 10.0 * (4.0 + 2.0 + 3.0 + 5.0) / 4.0
