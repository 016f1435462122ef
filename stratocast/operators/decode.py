"""Decoding of topic records into typed rows (live readings and daily history)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.functions.jsoncodec import READ_TIMESTAMP_FORMAT, with_json_object
from stratocast.functions.timeparse import parse_day, parse_event_time
from stratocast.schemas import (
    ANOMALY_ARCHIVE, GRADED_READING, HISTORY_FIELDS, HISTORY_NUMERIC, LEVEL_CHANGE, READING_FIELDS, READING_NUMERIC,
)


# Measures and coordinates: plain decimal text, as JSON writes numbers.
NUMBER = r"^-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def _typed_fields(parsed, fields, numeric):
    out = []
    for name in fields:
        c = parsed.getField(name)
        out.append((F.when(c.rlike(NUMBER), c.try_cast("double")) if name in numeric else c).alias(name))
    return out


def decode_readings(records: DataFrame, keep: tuple[str, ...] = ("msg_offset", "msg_time"),
                    value: str = "value", object_flag: str | None = None) -> DataFrame:
    """Live topic records -> one typed reading per record, none dropped.

    Coordinates may arrive as JSON numbers or numeric strings (the coordinate feed
    sends strings); both read as doubles. A record that is not a JSON object gives a
    row of NULL fields. ``event_time`` is ``time`` parsed as a UTC ISO date-time, NULL
    when unusable. Columns named in ``keep`` (offset and arrival time by default) are
    carried through unchanged in front. ``object_flag`` names an optional boolean
    column telling whether the value was a JSON object.
    """
    parsed = with_json_object(records, value, READING_FIELDS, "_p")
    p = F.col("_p")
    flag = [p.isNotNull().alias(object_flag)] if object_flag else []
    return parsed.select(
        *[F.col(k) for k in keep],
        *_typed_fields(p, READING_FIELDS, READING_NUMERIC),
        *flag,
    ).withColumn("event_time", parse_event_time(F.col("time")))


def decode_history(records: DataFrame, keep: tuple[str, ...] = ("msg_offset",),
                   value: str = "value") -> DataFrame:
    """History topic records -> one typed city-day row per record, repeats kept.

    ``date`` keeps the raw text; ``day`` is that text as a valid yyyy-MM-dd calendar
    date, else NULL.
    """
    parsed = with_json_object(records, value, HISTORY_FIELDS, "_p")
    typed = parsed.select(
        *[F.col(k) for k in keep],
        *_typed_fields(F.col("_p"), HISTORY_FIELDS, HISTORY_NUMERIC),
    )
    return typed.select(
        *[F.col(k) for k in keep], "city", "country", "date",
        parse_day(F.col("date")).alias("day"), "temp_max", "temp_min", "wind_max",
    )


def decode_graded_messages(records: DataFrame) -> DataFrame:
    """Graded topic messages -> graded readings. The message key carries the source
    offset; the value holds the nine graded fields (missing ones read as NULL)."""
    return _decoded_messages(records, GRADED_READING.fields[1:])


def decode_anomaly_messages(records: DataFrame) -> DataFrame:
    """Anomaly topic messages -> the anomaly report's rows, keyed by source offset."""
    return _decoded_messages(records, [f for f in ANOMALY_ARCHIVE.fields if f.name not in ("msg_offset", "year", "month")])


def decode_notifications(records: DataFrame) -> DataFrame:
    """Notification messages -> changes of alert levels, keyed by source offset."""
    return _decoded_messages(records, LEVEL_CHANGE.fields)


def _decoded_messages(records: DataFrame, fields: list[T.StructField]) -> DataFrame:
    parsed = F.from_json("value", T.StructType(fields),
                         {"timestampFormat": READ_TIMESTAMP_FORMAT, "timeZone": "UTC"})
    return records.select(F.col("key").cast("bigint").alias("msg_offset"),
                          *[parsed.getField(f.name).alias(f.name) for f in fields])
