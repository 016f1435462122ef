"""Topic readers.

A topic is either a Kafka topic (``KafkaTopic``) or a file topic: a Parquet file or a
folder of Parquet files whose rows are topic records (msg_offset, msg_partition,
msg_time, value, and optionally a message key). Both kinds yield the same columns, so
every job runs unchanged on either. The Kafka path needs the spark-sql-kafka package
on the classpath.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.schemas import TOPIC_RECORD

# Columns of a topic record as the jobs see them.
FILE_TOPIC_SCHEMA = T.StructType(TOPIC_RECORD.fields[:3] + [
    T.StructField("key", T.StringType(), True), T.StructField("value", T.StringType(), True),
])


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)


# Kafka numbers each partition on its own. The partition goes into the bits above these, so
# that ``msg_offset`` tells all records of a topic apart; in partition 0 it is the offset.
OFFSET_BITS = 47


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        (F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")).alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _file_reader(reader, path: str):
    """Point a stream reader at a Parquet file or a folder of Parquet files. A file
    stream must watch a folder, so a single file is selected from its folder."""
    local = "://" not in path or path.startswith("file:")
    if local and path.endswith(".parquet") and os.path.isfile(path.removeprefix("file:")):
        parent, name = os.path.split(path)
        return reader.option("pathGlobFilter", name), parent
    return reader, path


def read_topic(spark: SparkSession, source: KafkaTopic | str, spread: int | None = None) -> DataFrame:
    """Read a whole topic once, earliest to latest, as a batch DataFrame. No offsets
    are stored, so reading again returns every record again. ``spread`` deals the records
    of a file topic to so many partitions, which shuffles them all: use it for a small topic
    stored as a single row group."""
    if isinstance(source, KafkaTopic):
        df = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", source.servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", "earliest").option("endingOffsets", "latest")
              .options(**source.options).load())
        return _from_kafka(df)
    df = spark.read.schema(FILE_TOPIC_SCHEMA).parquet(source)
    return df.repartition(spread) if spread else df


def read_topic_stream(spark: SparkSession, source: KafkaTopic | str,
                      starting: str = "latest",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a streaming DataFrame.

    ``starting`` applies to Kafka (``latest`` or ``earliest``) on a query's first
    start; a restarted query resumes from its checkpointed offsets. A file topic is
    read from its first file, at most ``max_files_per_trigger`` files per micro-batch.
    """
    if isinstance(source, KafkaTopic):
        df = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", source.servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", starting)
              .options(**source.options).load())
        return _from_kafka(df)
    reader = spark.readStream.schema(FILE_TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader, path = _file_reader(reader, source)
    return reader.parquet(path)
