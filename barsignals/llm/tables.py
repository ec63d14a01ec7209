"""Reading tables, storing intermediate ones, and the word expressions that operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import run_folder

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver found it, also when it isn't installed."""
    environment = spark.sparkContext.environment
    paths = [*filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)), str(Path(__file__).parents[2])]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `<folder>/<name>.parquet`."""
    share_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` in the shared checkpoint folder and read it back.

    This cuts lineage: what follows survives lost executors without computing `df` again.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_by_batch(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """`work` for `mapInArrow`, given one batch at a time; Arrow's spare memory goes back to the machine after each.

    Python workers outlive their tasks and share the executor's memory. What one keeps for later is missing elsewhere.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(iter([batch]))
            del batch
            pa.default_memory_pool().release_unused()

    return each


def row_of(df: DataFrame) -> Column:
    """All columns of `df` as one struct, so that added columns cannot clash with its names."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns))


def words(text: Column) -> Column:
    """The words between ASCII white space, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space, as a long."""
    return F.size(words(text)).cast("long")
