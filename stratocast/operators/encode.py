"""Outgoing message bodies: rows packed as JSON values for the topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.functions.jsoncodec import FINE_TIMESTAMP_FORMAT, to_json_message
from stratocast.schemas import ANOMALY_MESSAGE_FIELDS, GRADED_MESSAGE_FIELDS

RECORD_FIELDS = ("city", "country", "hottest_day", "coldest_day", "strongest_wind")


def _timed_message(*fields: str) -> Column:
    """The fields as a message whose ``event_time`` loses nothing when it is read back."""
    return (F.when(F.unix_micros("event_time") % 1000 != 0, to_json_message(*fields, timestamp_format=FINE_TIMESTAMP_FORMAT))
            .otherwise(to_json_message(*fields)))


def graded_messages(graded: DataFrame, key: str = "msg_offset") -> DataFrame:
    """(key, value): the nine graded fields as one JSON object, NULL fields omitted,
    event_time in ISO 8601 with milliseconds (microseconds where it has them) and a UTC offset."""
    return graded.select(F.col(key), _timed_message(*GRADED_MESSAGE_FIELDS).alias("value"))


def anomaly_messages(anomalies: DataFrame, key: str = "msg_offset") -> DataFrame:
    """(key, value): city, country, event_time, variable, observed_value and
    expected_value as one JSON object, NULL fields omitted."""
    return anomalies.select(F.col(key), _timed_message(*ANOMALY_MESSAGE_FIELDS).alias("value"))


def records_message(records: DataFrame) -> DataFrame:
    """(value): the climate records row as one JSON object with {date, value} objects;
    dates as yyyy-MM-dd, values as JSON numbers."""
    return records.select(to_json_message(*RECORD_FIELDS).alias("value"))
