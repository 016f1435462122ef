"""Partitioned table writers, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratocast.sources.tables import folder_name


def cluster_for_write(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Rebalance rows on the partition columns before a partitioned write. Each task
    then holds few partition values, so few files are written; adaptive execution
    splits a partition value holding a large share of the rows (a hot city) into
    several tasks of the advisory size and merges small ones, so no task receives
    an unbounded share."""
    return df.hint("rebalance", *by)


def append_table(df: DataFrame, path: str, by: tuple[str, ...] = ("country", "city"),
                 fmt: str = "parquet") -> None:
    """Append rows to a table partitioned by the text columns ``by``. Nothing is deduplicated:
    appending the same rows twice stores them twice. ``read_named_table`` returns the exact
    names, empty ones included."""
    (cluster_for_write(df, by).withColumns({c: folder_name(c) for c in by}).write.mode("append").partitionBy(*by).format(fmt).save(path))


def replace_table(df: DataFrame, path: str, by: tuple[str, ...] = ("country", "city"),
                  fmt: str = "parquet") -> None:
    """Replace the whole table, not only the partitions present in ``df``. Names are kept as
    by ``append_table``."""
    (cluster_for_write(df, by).withColumns({c: folder_name(c) for c in by}).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*by).format(fmt).save(path))


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store a micro-batch's rows in a partition of their own, ``batch_id``. A batch repeated after a
    failure writes the same partition again and so replaces what its first attempt left."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def archive_stream(df: DataFrame, path: str, checkpoint: str,
                   by: tuple[str, ...] = ("country", "city"), fmt: str = "parquet",
                   trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start an append-only streaming file sink partitioned by ``by``. The sink's
    commit log and the checkpoint make the output exactly once across restarts.

    Each micro-batch is clustered like a batch write (see ``cluster_for_write``), so that it
    leaves one file per partition value, and several only where a hot city has more than the
    advisory partition size. Adaptive execution does this for streams without state."""
    w = (cluster_for_write(df, by).writeStream.format(fmt).outputMode("append").partitionBy(*by)
         .option("path", path).option("checkpointLocation", checkpoint))
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
