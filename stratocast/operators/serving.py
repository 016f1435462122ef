"""The serving view over loaded history and live readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ("country", "city", "day")
MEASURES = ("temp_max", "temp_min", "wind_max")
BATCH, LIVE = "batch", "live"


def live_days(graded: DataFrame) -> DataFrame:
    """Highest and lowest temperature and strongest wind per city and UTC day of live readings."""
    return (graded.where(F.col("event_time").isNotNull()).groupBy("country", "city", F.to_date("event_time").alias("day"))
            .agg(F.max("temperature").alias("temp_max"), F.min("temperature").alias("temp_min"), F.max("windspeed").alias("wind_max")))


def serve_days(history: DataFrame, live: DataFrame) -> DataFrame:
    """One row per city and day of either input, each with at most one. A day of the loaded ``history``
    counts as a whole, missing measures included; the live layer serves the others. Rows
    without a country or city are left out. Names match exactly."""
    sides = [df.where(F.col("day").isNotNull()).dropna(subset=["country", "city"]).select(*DAY_KEYS, F.struct(
        F.lit(name).alias("source"), *MEASURES).alias(name)) for df, name in ((history, BATCH), (live, LIVE))]
    return (sides[0].join(sides[1], list(DAY_KEYS), "full").withColumn("_day", F.coalesce(BATCH, LIVE))
            .select(*DAY_KEYS, "_day.*"))
