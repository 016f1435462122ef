"""Anomaly rules comparing a graded reading with its monthly baseline.

Every rule follows SQL three-valued logic: a missing reading or baseline value makes
the rule unknown (NULL), never false, so the caller can see unknown outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratocast.config import LEVEL_0, AnomalyRules

TYPE_TEMPERATURE, TYPE_WIND, TYPE_ALERT, TYPE_NONE = "temperature", "wind", "alert", "none"


def temp_anomaly(rules: AnomalyRules = AnomalyRules()) -> Column:
    """|temperature - temp_mean| > delta, two-sided and strict."""
    return F.abs(F.col("temperature") - F.col("temp_mean")) > rules.temp_delta


def wind_anomaly(rules: AnomalyRules = AnomalyRules()) -> Column:
    """windspeed > wind_mean + sigmas * wind_std, one-sided and strict. Unknown when
    the month has no wind spread (a single-value or missing deviation)."""
    return F.col("windspeed") > F.col("wind_mean") + rules.wind_sigmas * F.col("wind_std")


def alert_anomaly(rules: AnomalyRules = AnomalyRules()) -> Column:
    """A live wind alert (level above level_0) in a month whose historical alert
    probability is below the limit. The heat level plays no part."""
    return ((F.col("wind_alert_level") != LEVEL_0)
            & (F.col("alert_probability") < rules.max_probability))


def any_true(*flags: Column) -> Column:
    """Three-valued OR: true if any flag is true, false if all are false, else NULL."""
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def anomaly_type(temp: Column, wind: Column, alert: Column) -> Column:
    """The first rule that is true, in the order temperature, wind, alert; else none."""
    return (F.when(temp, F.lit(TYPE_TEMPERATURE))
            .when(wind, F.lit(TYPE_WIND))
            .when(alert, F.lit(TYPE_ALERT))
            .otherwise(F.lit(TYPE_NONE)))
