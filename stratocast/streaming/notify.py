"""Alert notifications: one message when a city's wind or heat alert level changes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratocast.config import LEVEL_0, AlertBands
from stratocast.functions.alerts import heat_alert_level, wind_alert_level
from stratocast.functions.jsoncodec import FINE_TIMESTAMP_FORMAT, to_json_message
from stratocast.operators.decode import decode_readings
from stratocast.sinks.topics import publish_stream
from stratocast.sources.topics import KafkaTopic, read_topic_stream

CHANGE_SCHEMA = ("msg_offset long, measure string, country string, city string, event_time timestamp, "
                 "old_level string, new_level string, value double")
# Event time (in microseconds) and level of the last reading that counted.
LAST_SCHEMA = "at long, level string"


def measured_levels(readings: DataFrame, bands: AlertBands = AlertBands(null_level=None)) -> DataFrame:
    """A row per reading and measure (``wind``, ``heat``) with its ``level`` and ``value``. Readings
    without a country, city or event time and missing measures are left out."""
    both = F.array(*[F.struct(F.lit(name).alias("measure"), level.alias("level"), F.col(value).alias("value")) for name, level, value in (
        ("wind", wind_alert_level("windspeed", bands), "windspeed"),
        ("heat", heat_alert_level("temperature", bands), "temperature"))])
    known = readings.dropna(subset=["country", "city", "event_time"])
    return (known.select("msg_offset", "msg_time", "country", "city", "event_time", F.inline(both))
            .where(F.col("level").isNotNull()).withColumn("at", F.unix_micros("event_time")))


def changes_of_city(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The readings of one city and measure at which the level changed. In arrival order, a reading
    counts if its event time is later than all before it, so resent and late ones do not. Of
    readings with one event time only the first to arrive can count; the others are dropped
    piece by piece, so what is held grows with the event times of a micro-batch, not its polls."""
    at, level = state.get if state.exists else (None, LEVEL_0)
    first = None
    for rows in batches:
        rows = rows if at is None else rows[rows["at"] > at]
        first = pd.concat([first, rows]) if first is not None else rows
        first = first.sort_values(["msg_time", "msg_offset"]).drop_duplicates("at")
    if first is None or first.empty:
        return
    counted = first[first["at"] > first["at"].cummax().shift(fill_value=first["at"].min() - 1)]
    old = counted["level"].shift(fill_value=level)
    state.update((int(counted["at"].iloc[-1]), counted["level"].iloc[-1]))
    changed = counted.assign(old_level=old, new_level=counted["level"])[old != counted["level"]]
    yield changed[["msg_offset", "measure", "country", "city", "event_time", "old_level", "new_level", "value"]]


def run_notifications(spark: SparkSession, source: KafkaTopic | str, sink: KafkaTopic | str, checkpoint: str,
                      bands: AlertBands = AlertBands(null_level=None), starting: str = "latest", trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Notification job: follow each city's wind and heat alert level and publish every change as one
    JSON message (key: source offset). The last level of each city lives in the checkpoint. The
    topic must bring readings in arrival order from one micro-batch to the next."""
    records = read_topic_stream(spark, source, starting, max_files_per_trigger)
    changes = measured_levels(decode_readings(records), bands).groupBy("country", "city", "measure").applyInPandasWithState(
        changes_of_city, CHANGE_SCHEMA, LAST_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    message = to_json_message("measure", "country", "city", "event_time", "old_level", "new_level", "value",
                              timestamp_format=FINE_TIMESTAMP_FORMAT)
    return publish_stream(changes.select("msg_offset", message.alias("value")), sink, checkpoint, key="msg_offset", trigger=trigger)
