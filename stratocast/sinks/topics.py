"""Topic writers. A message is a ``value`` text column and an optional ``key``.

File topics receive Parquet files of (msg_offset, msg_partition, msg_time, key,
value); ``msg_time`` is the publishing time and the offset columns are NULL, since
only a broker assigns offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratocast.sources.topics import KafkaTopic


def _as_messages(df: DataFrame, key: str | None, for_kafka: bool) -> DataFrame:
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    if for_kafka:
        return df.select(k.alias("key"), F.col("value"))
    return df.select(
        F.lit(None).cast("bigint").alias("msg_offset"), F.lit(None).cast("int").alias("msg_partition"),
        F.current_timestamp().alias("msg_time"), k.alias("key"), F.col("value"),
    )


def publish(df: DataFrame, sink: KafkaTopic | str, key: str | None = None) -> None:
    """Append the messages of a bounded DataFrame to a topic in one write."""
    if isinstance(sink, KafkaTopic):
        (_as_messages(df, key, True).write.format("kafka")
         .option("kafka.bootstrap.servers", sink.servers).option("topic", sink.topic)
         .options(**sink.options).save())
        return
    _as_messages(df, key, False).write.mode("append").parquet(sink)


def publish_stream(df: DataFrame, sink: KafkaTopic | str, checkpoint: str,
                   key: str | None = None, trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Start a streaming query appending messages to a topic, resumable from
    ``checkpoint``. Kafka delivery is at least once; a file topic commits each
    micro-batch exactly once."""
    msgs = _as_messages(df, key, isinstance(sink, KafkaTopic))
    w = msgs.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    if isinstance(sink, KafkaTopic):
        w = (w.format("kafka").option("kafka.bootstrap.servers", sink.servers)
             .option("topic", sink.topic).options(**sink.options))
        return w.start()
    return w.format("parquet").option("path", sink).start()


def arrival_ranges(records: DataFrame, ranges: int) -> list[DataFrame]:
    """Topic records cut into consecutive ranges of arrival time, equally long; all of them
    empty if there are no records."""
    span = records.agg(F.min(F.unix_micros("msg_time")), F.max(F.unix_micros("msg_time"))).first()
    if span[0] is None:
        return [records] * ranges
    step = (span[1] - span[0]) // ranges + 1
    arrived = lambda k: F.timestamp_micros(F.lit(span[0] + k * step))
    return [records.where((F.col("msg_time") >= arrived(k)) & (F.col("msg_time") < arrived(k + 1)))
            for k in range(ranges)]


def replay(records: DataFrame, path: str) -> None:
    """Append topic records, offsets and arrival times kept, to a file topic, in a file for each
    core: a range of arrival time may come from a single file, and a stream would then decode
    it in one task. A stream reads files in the order they were written, so
    ranges of arrival time replayed one after the other reach it in that order."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    records.repartition(cores).write.mode("append").parquet(path)
