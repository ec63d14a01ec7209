"""Stop-and-restart runs of the stateful streams over a table split in two by arrival time.

The split stages input for the restart: the first part is replayed and the
stream stopped, then the rest is added to the same source folder and the
stream restarted from its checkpoint. The library code is the ordinary
streaming job, called twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import run_folder
from barsignals.operators.batches import SUMMARY_COLUMNS
from barsignals.plans.streams import POLL_COLUMNS
from barsignals.sources.replay import files_of_a_slice, write_time_slices
from barsignals.sources.topics import read_table
from barsignals.streaming import jobs
from barsignals.streaming.jobs import read_topic_files
from barsignals.streaming.sinks import read_log

# Records arriving before this instant form the first run.
SPLIT_AT = "2026-03-15 00:00:00"


def _two_runs(spark: SparkSession, folder: str, table: str, label: str, start) -> str:
    work = run_folder(spark, label)
    records = read_table(spark, folder, table)
    cut = F.col("timestamp") < F.to_timestamp(F.lit(SPLIT_AT))
    for part, due in (("a", cut), ("b", ~cut)):
        written = write_time_slices(records.where(due), f"{work}/replay/{part}", 3)
        start(read_topic_files(spark, f"{work}/replay/*/*", files_of_a_slice(spark, written)), work)
    return work


def resume_stream_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signal stream stopped after the first part and restarted from its checkpoint."""
    work = _two_runs(spark, folder, "stat_records", "resume_stream_signals",
                     lambda s, w: jobs.advise(s, f"{w}/signals", f"{w}/checkpoint"))
    return read_log(spark, f"{work}/signals").select(*POLL_COLUMNS)


def resume_stream_summarise(spark: SparkSession, folder: str) -> DataFrame:
    """Summary stream stopped after the first part and restarted from its checkpoint."""
    work = _two_runs(spark, folder, "price_records", "resume_stream_summarise",
                     lambda s, w: jobs.summarise(s, f"{w}/stats", f"{w}/checkpoint"))
    return jobs.summaries(spark, f"{work}/stats").select(*SUMMARY_COLUMNS)
