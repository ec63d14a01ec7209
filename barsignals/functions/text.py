"""Column expressions that read the loosely formatted text of price feeds.

Every function here takes and returns `Column`s, so it runs inside Spark's
generated code on the executors and works the same on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. White space around it doesn't count,
# as in casts to numbers.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Lenient date prefix: 1-4, 1-2 and 1-2 digits, not followed by a digit.
LENIENT_DATE_PATTERN = r"^(\d{1,4})-(\d{1,2})-(\d{1,2})(?!\d)"
STRICT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# The header line of a price-history CSV file.
CSV_HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas, quotes not special, dropping trailing empty fields.

    An empty line gives one empty field; a line of commas only gives none.
    """
    stripped = F.regexp_replace(line, ",+$", "")
    return (
        F.when((F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def is_decimal(text: Column) -> Column:
    """True when the text, trimmed, is a decimal number; false for null."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def as_double(text: Column) -> Column:
    """Read a decimal number as double, 0.0 for anything else (null included)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).otherwise(F.lit(0.0))


def as_long(text: Column) -> Column:
    """Read an integer as is, a decimal truncated toward zero, 0 for anything else."""
    number = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(text.rlike(DECIMAL_PATTERN), number).otherwise(F.lit(0).cast("bigint"))


def lenient_date(text: Column) -> Column:
    """Read a `y-m-d` prefix leniently: January 1 of year y, plus m-1 months, plus d-1 days.

    `2019-02-30` gives 2019-03-02 and `2024-01-09 16:00` gives 2024-01-09; text
    without such a prefix gives null.
    """
    y = F.regexp_extract(text, LENIENT_DATE_PATTERN, 1)
    m = F.regexp_extract(text, LENIENT_DATE_PATTERN, 2)
    d = F.regexp_extract(text, LENIENT_DATE_PATTERN, 3)
    ok = F.coalesce(text.rlike(LENIENT_DATE_PATTERN), F.lit(False))
    base = F.make_date(y.cast("int"), F.lit(1), F.lit(1))
    return F.when(ok, F.date_add(F.add_months(base, m.cast("int") - 1), d.cast("int") - 1))


def strict_date(text: Column) -> Column:
    """Read exactly `yyyy-MM-dd` as a real calendar date, else null."""
    ok = F.coalesce(text.rlike(STRICT_DATE_PATTERN), F.lit(False))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def symbol_from_path(path: Column) -> Column:
    """The last path segment without a final `.csv` in any letter case."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"(?i)\.csv$", "")
