"""Alert grading of decoded live readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.config import AlertBands
from stratocast.functions.alerts import alert_flag, heat_alert_level, wind_alert_level

GRADED_COLUMNS = (
    "city", "country", "latitude", "longitude", "temperature", "windspeed", "event_time",
)


def grade_readings(readings: DataFrame, bands: AlertBands = AlertBands(),
                   keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Add wind and heat alert levels to every reading; nothing is filtered.

    Output: the ``keep`` columns, then city, country, latitude, longitude, temperature,
    windspeed, event_time, wind_alert_level, heat_alert_level. The raw ``time`` and
    ``winddirection`` are dropped.
    """
    return readings.select(
        *[F.col(k) for k in keep],
        *[F.col(c) for c in GRADED_COLUMNS],
        wind_alert_level("windspeed", bands).alias("wind_alert_level"),
        heat_alert_level("temperature", bands).alias("heat_alert_level"),
    )


def with_alert_flags(graded: DataFrame) -> DataFrame:
    """Add 0/1 columns wind_alert and heat_alert (1 for level_1 or level_2)."""
    return graded.withColumns({
        "wind_alert": alert_flag("wind_alert_level"),
        "heat_alert": alert_flag("heat_alert_level"),
    })
