"""Reading folders of price-history text files, line by line, with file names and line numbers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators.sequence import number_in_order


def read_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """`file_name` (within `folder`), `line_no` (from 1) and `line` of every text file under `folder`.

    Large files are read in splits, each line in the split where it begins. Within a split, row ids
    grow from line to line; so lines are numbered split by split, and no task needs a whole file.
    """
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"))
    numbered = number_in_order(lines, ["path"], ["split", "row"], F.col("split"), "before")
    name = F.col("path").substr(F.locate(root, F.col("path")) + F.lit(len(root)), F.length("path"))
    return numbered.select(name.alias("file_name"), (F.col("before") + 1).alias("line_no"), "line")
