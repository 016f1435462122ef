"""Anomaly detection: attach each graded reading's monthly baseline and apply the
temperature, wind and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.config import AnomalyRules
from stratocast.functions.rules import (
    TYPE_TEMPERATURE, TYPE_WIND, alert_anomaly, anomaly_type, any_true, temp_anomaly,
    wind_anomaly,
)
from stratocast.functions.timeparse import calendar_month
from stratocast.operators.profiles import PROFILE_KEYS

def attach_baseline(graded: DataFrame, baseline: DataFrame) -> DataFrame:
    """Left equi-join of readings to the baseline on (country, city, calendar month of
    event_time). Matching is exact and case-sensitive and a NULL key never matches, so
    unmatched readings keep NULL baseline values.

    The baseline has at most twelve rows per city. Pass it as a stored table, whose file
    size lets Spark broadcast it instead of shuffling the readings. All baseline columns
    are attached (at least temp_mean, wind_mean, wind_std, alert_probability).
    """
    with_month = graded.withColumn("month", calendar_month("event_time"))
    return with_month.join(baseline, list(PROFILE_KEYS), "left")


def classify(joined: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Add the outcome of each rule (NULL when unknown), their three-valued OR
    ``is_anomaly`` and ``anomaly_type``, the first true rule or ``none``."""
    t, w, a = temp_anomaly(rules), wind_anomaly(rules), alert_anomaly(rules)
    return joined.withColumns({
        "temp_anomaly": t, "wind_anomaly": w, "alert_anomaly": a,
    }).withColumns({
        "is_anomaly": any_true(F.col("temp_anomaly"), F.col("wind_anomaly"), F.col("alert_anomaly")),
        "anomaly_type": anomaly_type(F.col("temp_anomaly"), F.col("wind_anomaly"), F.col("alert_anomaly")),
    })


def anomaly_report(classified: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One row per reading whose rules' OR is true: city, country, event_time, the
    type as ``variable`` and (observed, expected) as (temperature, temp_mean),
    (windspeed, wind_mean) or (NULL, alert_probability)."""
    v = F.col("anomaly_type")
    observed = (F.when(v == TYPE_TEMPERATURE, F.col("temperature"))
                .when(v == TYPE_WIND, F.col("windspeed"))
                .otherwise(F.lit(None).cast("double")))
    expected = (F.when(v == TYPE_TEMPERATURE, F.col("temp_mean"))
                .when(v == TYPE_WIND, F.col("wind_mean"))
                .otherwise(F.col("alert_probability")))
    return classified.filter(F.col("is_anomaly")).select(
        *[F.col(k) for k in keep], "city", "country", "event_time",
        v.alias("variable"), observed.alias("observed_value"), expected.alias("expected_value"),
    )


def detect_anomalies(graded: DataFrame, baseline: DataFrame,
                     rules: AnomalyRules = AnomalyRules(),
                     keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Graded readings + baseline -> anomaly report (join, classify, report)."""
    return anomaly_report(classify(attach_baseline(graded, baseline), rules), keep)


def unmatched_readings(graded: DataFrame, baseline: DataFrame) -> DataFrame:
    """Readings that find no baseline row, counted per (country, city, month). These
    silently vanish from the anomaly report; case or spacing variants of a name and
    NULL keys all count here."""
    with_month = graded.withColumn("month", calendar_month("event_time"))
    keys = baseline.select(*PROFILE_KEYS)
    return (with_month.join(keys, list(PROFILE_KEYS), "left_anti")
            .groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("readings")))
