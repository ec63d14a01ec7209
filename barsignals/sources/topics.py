"""Topic tables: keyed messages as stored on a message bus.

A topic table has the columns of a Kafka record: `key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp`. The same
functions serve a table read from files and a stream read from Kafka, since
Spark's Kafka source produces exactly these columns.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]
TOPIC_SCHEMA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_kafka(spark: SparkSession, servers: str, *, topic: str | None = None, pattern: str | None = None,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               stream: bool = True) -> DataFrame:
    """Read topics from Kafka, by exact name or by a case-insensitive whole-name pattern.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    if pattern is not None:
        reader = reader.option("subscribePattern", "(?i)" + pattern)
    else:
        reader = reader.option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets)
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*TOPIC_SCHEMA_COLUMNS)


def pattern_matches(topic: Column, pattern: str) -> Column:
    """Whole-name, case-insensitive regular-expression match, as a Kafka pattern subscription."""
    return F.coalesce(topic.rlike("(?i)^(?:" + pattern + ")$"), F.lit(False))


def pattern_is_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether Java's regular expressions accept the pattern; an invalid one subscribes to nothing."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile("(?i)^(?:" + pattern + ")$")
    except IllegalArgumentException:
        return False
    return True


def by_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches `pattern`, ignoring case."""
    return records.where(pattern_matches(F.col("topic"), pattern))


def by_name(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, by exact name (case counts)."""
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows with equal record ids are whole copies, so any copy may stand for the
    record. The aggregate combines copies map-side before the shuffle, so a
    record repeated many times never lands whole in one task.
    """
    return records.distinct()


def message_records(messages: DataFrame, topic: str | Column) -> DataFrame:
    """Keyed messages (`symbol`, `value` text) as records of `topic`, with the other columns as they are.

    On a cluster with the Kafka connector, `write_kafka` sends the same messages to a broker.
    """
    others = [c for c in messages.columns if c not in ("symbol", "value")]
    return messages.select(F.col("symbol").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                           *others, (F.lit(topic) if isinstance(topic, str) else topic).alias("topic"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send keyed messages (`symbol`, `value`) to a Kafka topic."""
    (messages.select(F.col("symbol").alias("key"), F.col("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
