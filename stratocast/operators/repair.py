"""Repair of the daily history: unusable dates set aside, months recorded in °F converted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.operators.climate import fahrenheit_months

MONTH_KEYS = ("country", "city", "year", "month")


def convert_fahrenheit(days: DataFrame, history: DataFrame) -> DataFrame:
    """``days`` with both temperatures in °C and ``converted`` for every day of a month that
    ``history``, as it was loaded, has in °F (see ``fahrenheit_months``). NULL names equal each other.
    The months found are few, at most one row per city and month."""
    wrong = fahrenheit_months(history).select(*[F.col(k).alias(f"_{k}") for k in MONTH_KEYS])
    dated = days.withColumns({"year": F.year("day"), "month": F.month("day")})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in MONTH_KEYS]
    joined = dated.join(wrong, same[0] & same[1] & same[2] & same[3], "left").withColumn("converted", F.col("_year").isNotNull())
    celsius = lambda c: F.when(F.col("converted"), (F.col(c) - 32) / 1.8).otherwise(F.col(c))
    return joined.withColumns({c: celsius(c) for c in ("temp_max", "temp_min")}).select(*days.columns, "converted")
