"""Decoding price and stats messages into typed rows, with a validity flag.

A message is valid when its key is present and its value is one complete
UTF-8 JSON object holding every required name (a JSON null counts as
present; extra names are ignored). Numbers may come as JSON numbers or as
strings; unreadable numbers become 0, as the original consumer read them.
Invalid messages keep null decoded fields and get a quarantine reason.

Everything is JSON parsing inside the JVM (`from_json`, `json_object_keys`),
so decoding is a narrow, code-generated map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions.text import as_double, as_long
from barsignals.sources.topics import distinct_records

PRICE_FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]
STATS_FIELDS = ["lastTimestamp", "meanHigh", "meanLow", "meanOpen", "meanClose", "meanVolume", "lastClose"]

# Strict JSON: no single quotes, no NaN/Infinity tokens, no comments.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                 "allowUnquotedControlChars": "false", "allowNumericLeadingZeros": "false"}

# Where a value closes its wrapping bracket itself, it does so behind an object.
BRACKET_AFTER_OBJECT = r"\}\s*\]"


def _wrapped(text: Column) -> Column:
    """The value wrapped in `[...]`: parses as a one-element array exactly when it is one JSON text."""
    return F.concat(F.lit("["), text, F.lit("]"))


def _is_whole(text: Column) -> Column:
    """False when something follows the JSON text.

    A parser stops at the bracket that closes its wrapping, so `{}] tail` passes in `[...]`. Within
    an object the same text is an error, and what passes there fails in `[...]`.
    """
    return F.coalesce(F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1, F.lit(False))


def _decode(records: DataFrame, fields: list[str]) -> DataFrame:
    """Parse each value once into a map of its top-level names; derive presence, validity and reason.

    The parsed value is a generated column: Spark computes it once, and filters on validity read it
    instead of parsing again. Only two kinds of values are parsed a second time: those where a bracket
    follows an object, and those that are not one JSON object, to tell `not_object` from `not_json`.
    """
    text = F.col("value").cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    # Few values hold a bracket at all, and looking for one takes far less time than the pattern.
    may_parse = utf8 & (~text.contains("]") | ~text.rlike(BRACKET_AFTER_OBJECT) | _is_whole(text))
    parsed = F.when(may_parse, F.from_json(_wrapped(text), "array<map<string,string>>", _JSON_OPTIONS))
    d = records.select("*", F.explode_outer(F.array(parsed)).alias("_parsed"))
    d = d.withColumn("_m", F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)))).drop("_parsed")
    m = F.col("_m")
    missing = F.array_except(F.array(*[F.lit(f) for f in fields]), F.coalesce(F.map_keys(m), F.array()))
    any_json = utf8 & _is_whole(text) & F.coalesce(F.size(F.from_json(_wrapped(text), "array<string>", _JSON_OPTIONS)) == 1,
                                 F.lit(False))
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(m.isNull() & ~any_json, F.lit("not_json"))
        .when(m.isNull(), F.lit("not_object"))
        .when(F.size(F.col("_missing")) > 0, F.lit("missing_field"))
    )
    return (d.withColumn("_missing", missing)
            .withColumn("_reason", reason)
            .withColumn("is_valid", F.col("key").isNotNull() & m.isNotNull() & (F.size("_missing") == 0)))


def _bar_columns() -> list[Column]:
    m, valid = F.col("_m"), F.col("is_valid")
    return [F.when(valid, m["timestamp"]).alias("timestamp_text"),
            *[F.when(valid, as_double(m[f])).alias(f) for f in ("open", "high", "low", "close")],
            F.when(valid, as_long(m["volume"])).alias("volume")]


def _summary_columns() -> list[Column]:
    m, valid = F.col("_m"), F.col("is_valid")
    numeric = [("meanHigh", "mean_high"), ("meanLow", "mean_low"), ("meanOpen", "mean_open"),
               ("meanClose", "mean_close"), ("meanVolume", "mean_volume"), ("lastClose", "last_close")]
    return [F.when(valid, m["lastTimestamp"]).alias("last_timestamp"),
            *[F.when(valid, as_double(m[src])).alias(dst) for src, dst in numeric]]


def _of_messages(messages: DataFrame, fields: list[str], decoded: list[Column]) -> DataFrame:
    others = [c for c in messages.columns if c != "value"]
    return _decode(messages.withColumn("key", F.col("symbol")), fields).where("is_valid").select(*others, *decoded)


def price_bars(messages: DataFrame) -> DataFrame:
    """The valid ones of keyed price messages (`symbol`, `value`) as bars; other columns stay."""
    return _of_messages(messages, PRICE_FIELDS, _bar_columns())


def stats_summaries(messages: DataFrame) -> DataFrame:
    """The valid ones of keyed stats messages (`symbol`, `value`) as summaries; other columns stay."""
    return _of_messages(messages, STATS_FIELDS, _summary_columns())


def decode_prices(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed price bars from price messages, one row per record.

    Columns: topic, partition, offset, symbol, timestamp_text, open, high, low,
    close, volume, arrived_at, is_valid.
    """
    if dedupe:
        records = distinct_records(records)
    d = _decode(records, PRICE_FIELDS)
    return d.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("symbol"),
        *_bar_columns(),
        F.col("timestamp").alias("arrived_at"),
        "is_valid",
    )


def decode_stats(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed stats summaries from stats messages, one row per record.

    Columns: topic, partition, offset, symbol, last_timestamp, mean_high,
    mean_low, mean_open, mean_close, mean_volume (fraction kept), last_close,
    arrived_at, is_valid.
    """
    if dedupe:
        records = distinct_records(records)
    d = _decode(records, STATS_FIELDS)
    return d.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("symbol"),
        *_summary_columns(),
        F.col("timestamp").alias("arrived_at"),
        "is_valid",
    )


def _quarantine(records: DataFrame, fields: list[str], dedupe: bool) -> DataFrame:
    if dedupe:
        records = distinct_records(records)
    d = _decode(records, fields)
    return d.where(~F.col("is_valid")).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("symbol"),
        F.col("_reason").alias("reason"),
        F.when(F.col("_reason") == "missing_field", F.col("_missing"))
        .otherwise(F.array().cast("array<string>")).alias("missing"),
        F.col("value").cast("string").alias("value"),
    )


def quarantine_prices(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Undecodable price messages with the first failing reason and the missing names."""
    return _quarantine(records, PRICE_FIELDS, dedupe)


def quarantine_stats(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Undecodable stats messages with the first failing reason and the missing names."""
    return _quarantine(records, STATS_FIELDS, dedupe)
