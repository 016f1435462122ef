"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings for large inputs: adaptive execution sizes shuffle partitions from the data,
# splits skewed join and rebalance partitions, and merges small ones; scans split files
# into 256 MB pieces; streaming state lives in RocksDB instead of executor memory. The
# shuffle partition count is set from the cluster by ``apply_settings``.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


# Spark's own default is 10,000 rows, which hold tens of megabytes of text.
TEXTS_A_BATCH = 500


def apply_settings(spark: SparkSession, settings: dict[str, str] = CLUSTER_SETTINGS) -> dict[str, str]:
    """Set each of ``settings`` that the session has not set explicitly, and return
    the ones applied. An unset shuffle partition count becomes four per core of the
    cluster: batch jobs let adaptive execution coalesce it, and a stateful stream, whose
    state partitions it fixes at first start, gets a few per core. Call this before the
    first start of a streaming query, since the checkpoint then fixes both the state
    store provider and the partition count."""
    applied = {}
    settings = dict(settings)
    settings.setdefault("spark.sql.shuffle.partitions",
                        str(4 * spark.sparkContext.defaultParallelism))
    for key, value in settings.items():
        if spark.conf.get(key, None) is None or key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def use_utc(spark: SparkSession) -> None:
    """Calendar fields (month, day, year) of event times are UTC in every job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def short_batches(spark: SparkSession) -> None:
    """Hand rows to Python ``TEXTS_A_BATCH`` at a time, unless the session says otherwise. Whole
    texts are long, and Python workers outlive a stage: each keeps the room of its largest batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(TEXTS_A_BATCH))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (all tasks on this
    machine), a fresh temporary folder stands in for it; on a cluster a missing
    setting is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratocast-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "snapshot") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared work folder and
    return the table read back. This cuts the lineage (a lost executor re-reads the
    table instead of replaying the inputs) and freezes the result, so a small result
    such as a baseline is neither recomputed by each consumer nor changed by a later
    rewrite of its sources. The read-back carries real file sizes for the planner."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
