"""Keeping the messages of all topics: the archive's records, and its manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.sources.topics import RECORD_ID, distinct_records

ARCHIVED_ID = ["source", *RECORD_ID]
MANIFEST_ID = ["source", "topic", "partition", "arrival_date"]
_DAY_MICROS = 86_400_000_000


def archive_records(tables: dict[str, DataFrame]) -> DataFrame:
    """The distinct records of several tables, unchanged, each with its table's name as `source` and its UTC arrival date."""
    days = F.floor(F.unix_micros("timestamp") / F.lit(_DAY_MICROS)).cast("int")
    each = [distinct_records(records.select(*RECORD_ID, "timestamp", "key", "value"))
            .select(F.lit(name).alias("source"), "*", F.date_from_unix_date(days).alias("arrival_date"))
            for name, records in tables.items()]
    return reduce(DataFrame.unionByName, each)


def manifest(archived: DataFrame) -> DataFrame:
    """Per source, topic, partition and arrival day: how many records the archive holds, and which offsets it lacks."""
    first, last, n = F.min("offset"), F.max("offset"), F.count(F.lit(1))
    return archived.groupBy(*MANIFEST_ID).agg(
        n.alias("records"), first.alias("first_offset"), last.alias("last_offset"),
        (last - first + 1 - n).alias("missing_offsets"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).cast("long").alias("value_bytes"))
