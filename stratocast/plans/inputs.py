"""Input tables of the jobs, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratocast.operators.decode import decode_history, decode_readings
from stratocast.operators.grading import grade_readings
from stratocast.config import AlertBands
from stratocast.schemas import TABLE_SCHEMAS
from stratocast.sources.topics import read_topic


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def live_records(spark: SparkSession, root: str) -> DataFrame:
    """The live readings topic, read whole."""
    return read_topic(spark, f"{root}/weather_messages.parquet")


def history_records(spark: SparkSession, root: str) -> DataFrame:
    """The daily history topic, read whole."""
    return read_topic(spark, f"{root}/history_messages.parquet")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return decode_readings(live_records(spark, root))


def graded(spark: SparkSession, root: str, bands: AlertBands = AlertBands(),
           keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    return grade_readings(readings(spark, root), bands, keep)


def history(spark: SparkSession, root: str, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    return decode_history(history_records(spark, root), keep)
