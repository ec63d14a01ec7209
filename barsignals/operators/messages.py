"""Message and line encoders: stats messages, normalised price messages, signal lines.

Doubles are spelled with `barsignals.functions.numbers.double_text`, so a
message reads back to exactly the values it was made from. Everything is
string building inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions.numbers import double_text

STATS_NAMES = [("lastTimestamp", "last_timestamp"), ("meanHigh", "mean_high"), ("meanLow", "mean_low"),
               ("meanOpen", "mean_open"), ("meanClose", "mean_close"), ("meanVolume", "mean_volume"),
               ("lastClose", "last_close")]


def json_string(c: Column) -> Column:
    """A JSON string literal for the text (escaped), or `null`."""
    quoted = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(quoted.substr(F.lit(2), F.length(quoted) - 2))


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """`{"a":..,"b":..}` from already-encoded JSON values, in the given order, without white space."""
    parts = []
    for i, (name, value) in enumerate(pairs):
        parts.append(F.lit(("{" if i == 0 else ",") + '"' + name + '":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def stats_message(summaries: DataFrame) -> Column:
    """The stats message text of a batch summary."""
    pairs = [("lastTimestamp", json_string(F.col("last_timestamp")))]
    pairs += [(name, double_text(F.col(col))) for name, col in STATS_NAMES[1:]]
    return json_object(pairs)


def price_message_numbers() -> Column:
    """A decoded price bar as canonical JSON with numbers (timestamp as a JSON string or null)."""
    return json_object([
        ("timestamp", json_string(F.col("timestamp_text"))),
        ("open", double_text(F.col("open"))),
        ("high", double_text(F.col("high"))),
        ("low", double_text(F.col("low"))),
        ("close", double_text(F.col("close"))),
        ("volume", F.col("volume").cast("string")),
    ])


def signal_line() -> Column:
    """`lastTimestamp,stockSymbol,lastClose,deltaPercentage,position`, nulls written as `null`."""
    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat_ws(",", text(F.col("last_timestamp")), text(F.col("symbol")),
                       text(double_text(F.col("last_close"))), text(double_text(F.col("delta_percentage"))),
                       text(F.col("position")))
