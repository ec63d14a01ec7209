"""Storing what jobs produce: tables, topics of keyed messages, and text lines.

Each function writes and then reads back, so a job returns exactly what others will find, and later
steps start from stored rows. Rows that a table already holds are not written again: a job started
anew on the same folder neither repeats nor loses any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.sources.topics import message_records


def _read(like: DataFrame, path: str) -> DataFrame:
    return like.sparkSession.read.schema(like.schema).parquet(path)


def _exists(df: DataFrame, path: str) -> bool:
    try:
        df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and return it as it reads back."""
    rows.write.parquet(path)
    return _read(rows, path)


def append_new(rows: DataFrame, path: str, ids: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows whose `ids` the table at `path` doesn't hold yet, and return the whole table.

    Null ids equal null ids. `rows` holds each id once. With `partition_by`, rows are sorted into its folders
    first, so that each folder gets few files and a large one is still written by many tasks.
    """
    new = rows
    if _exists(rows, path):
        held = _read(rows, path).select(*[F.col(c).alias(f"_held_{c}") for c in ids])
        same = [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in ids]
        new = rows.join(held, same, "left_anti")
    if partition_by:
        new = new.repartitionByRange(*partition_by, *ids)
    new.write.mode("append").partitionBy(*partition_by).parquet(path)
    return _read(rows, path)


def newest_versions(held: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The row with the highest `version` for each of `ids`, without that column. Null ids equal null ids."""
    others = [c for c in held.columns if c not in (*ids, "version")]
    newest = held.groupBy(*ids).agg(F.max_by(F.struct(*others), "version").alias("_newest"))
    return newest.select(*ids, *[F.col(f"_newest.{c}").alias(c) for c in others])


def store_versions(rows: DataFrame, path: str, ids: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the `rows` that are new or changed since the last run as its `version`, and return the newest of each.

    A batch that was half full when it was first stored is thus replaced once it has filled up. `rows` holds
    each of `ids` once; what is stored already in the same form is not written again.
    """
    version = F.lit(1).cast("long").alias("version")
    if not _exists(rows, path):
        first = rows.select("*", version)
        first.write.partitionBy(*partition_by).parquet(path)
        return _read(first, path).drop("version")
    held = _read(rows.select("*", version), path)
    last = held.agg(F.max("version")).first()[0] or 0
    newest = newest_versions(held, ids).select(*[F.col(c).alias(f"_held_{c}") for c in rows.columns])
    changed = rows.join(newest, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in rows.columns], "left_anti")
    changed.withColumn("version", F.lit(last + 1).cast("long")).write.mode("append").partitionBy(*partition_by).parquet(path)
    return newest_versions(_read(held, path), ids).select(*rows.columns)


def publish(messages: DataFrame, path: str, topic: str | Column, ids: Sequence[str]) -> DataFrame:
    """Publish keyed messages (`symbol`, `value`) under `path` and return what the topics then hold.

    Other columns, `ids` among them, travel with the message as its headers. A message whose content changed is
    published again with the next `version`, and the newest version of each of `ids` counts.
    """
    stored = store_versions(message_records(messages, topic), path, ids, partition_by=["topic"])
    text = {"symbol": F.col("key").cast("string"), "value": F.col("value").cast("string")}
    return stored.select(*[text.get(c, F.col(c)).alias(c) for c in messages.columns])


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the column `line` as text files without a header, in a folder for each value of `partition_by`."""
    lines.select(*partition_by, "line").write.partitionBy(*partition_by).text(path)
