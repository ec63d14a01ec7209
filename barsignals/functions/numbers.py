"""Spelling doubles the way the original JSON messages and signal lines do.

A double is written with the fewest significant digits that read back to the
same value. Values with 0.001 <= |x| < 10^7 are written in plain decimal with
at least one digit after the point (`24.0`, `0.0123`); others as one digit, a
point, at least one more digit, `E` and the exponent (`1.370442E7`,
`1.5E-5`). Zero is `0.0`; non-finite values are `NaN`, `Infinity` and
`-Infinity`.

Spark's double-to-string cast follows this layout and always reads back
exactly, but on older JVMs it is occasionally longer than necessary. So the
cast is kept unless a spelling with one digit fewer also reads back; only
then (rarely) is the shortest scientific spelling searched for, still inside
the JVM, and laid out as above.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DIGITS = 17


def _significant_digits(spelled: Column) -> Column:
    mantissa = F.regexp_extract(spelled, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+|0+$", "")
    return F.length(digits)


def _scientific(x: Column, digits: Column) -> Column:
    """`d.ddde±XX` with `digits` significant digits (at least 1)."""
    fmt = F.concat(F.lit("%."), (F.greatest(digits, F.lit(1)) - 1).cast("string"), F.lit("e"))
    return F.printf(fmt, x)


def _shortest_scientific(x: Column) -> Column:
    """`d.ddde±XX` with the fewest digits that cast back to `x` exactly."""
    candidates = []
    for p in range(1, _MAX_DIGITS + 1):
        text = F.format_string(f"%.{p - 1}e", x)
        candidates.append(F.when(text.try_cast("double") == x, text))
    return F.coalesce(*candidates)


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a one-element `transform`)."""
    return F.transform(F.array(value), body)[0]


def _layout(digits: Column, exp: Column, x: Column) -> Column:
    """Plain or `E` notation from significant digits (no trailing zeros) and a decimal exponent."""
    n = F.length(digits)
    plain_pos = F.when(n <= exp + 1, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(_MAX_DIGITS + 2))))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_pos).otherwise(plain_neg)
    rest = digits.substr(F.lit(2), F.lit(_MAX_DIGITS + 2))
    scientific = F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."),
                          F.when(rest == "", F.lit("0")).otherwise(rest), F.lit("E"), exp.cast("string"))
    ax = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.when((ax >= 1e-3) & (ax < 1e7), plain).otherwise(scientific))


def _java_layout(sci: Column, x: Column) -> Column:
    """Lay out a scientific spelling `d.ddde±XX` as plain or `E` notation."""
    def parts(s: Column) -> Column:
        digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)e", 1), r"\.", ""), r"0+$", "")
        return F.struct(F.when(digits == "", F.lit("0")).otherwise(digits).alias("d"),
                        F.regexp_extract(s, r"e([+-]\d+)$", 1).cast("int").alias("e"))

    return _let(sci, lambda s: _let(parts(s), lambda p: _layout(p["d"], p["e"], x)))


def double_text(x: Column) -> Column:
    """Shortest round-trip spelling of a double, in the layout described above."""
    def spell(v: Column) -> Column:
        cast = v.cast("string")
        finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        digits = _significant_digits(cast)
        shorter_reads_back = _scientific(v, digits - 1).try_cast("double") == v
        too_long = finite & (v != 0) & (digits > 1) & shorter_reads_back
        return F.when(too_long, _java_layout(_shortest_scientific(v), v)).otherwise(cast)

    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(_let(x, spell))


def whole_sum(column: str) -> Column:
    """The sum of a bigint column as a bigint; null for a group whose sum doesn't fit, which stops no other group."""
    return F.sum(F.col(column).cast("decimal(38,0)")).try_cast("bigint")
