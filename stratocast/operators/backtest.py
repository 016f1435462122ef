"""Backtest of the anomaly rules on the daily history, so that thresholds can be tuned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratocast.config import AlertBands, AnomalyRules, DailyAlert, Plausibility
from stratocast.functions.alerts import daily_alert, wind_alert_level
from stratocast.functions.rules import TYPE_ALERT, TYPE_TEMPERATURE, TYPE_WIND, anomaly_type, any_true
from stratocast.operators.profiles import plausible

MONTH = ("country", "city", "month")
# Both sides of a threshold are rounded to so many decimals.
DECIMALS = 6


def earlier_baselines(days: DataFrame, bounds: Plausibility = Plausibility(), rule: DailyAlert = DailyAlert()) -> DataFrame:
    """For every city, calendar month and ``year``, the baseline of the years before it, if they make a
    plausible one. The days are reduced to sums per year first; a window then adds up the few
    years of a city's month."""
    sums = days.groupBy(*MONTH, "year").agg(
        F.count("*").alias("n"), F.sum(daily_alert("temp_max", "wind_max", rule)).alias("alerts"),
        *[f(m).alias(f"{m}_{name}") for m in ("temp_max", "wind_max") for name, f in (
            ("n", F.count), ("sum", F.sum), ("squares", lambda c: F.sum(F.col(c) * F.col(c))))])
    before = Window.partitionBy(*MONTH).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = sums.select(*MONTH, "year", *[F.sum(c).over(before).alias(c) for c in sums.columns[4:]])
    n, total = F.col("wind_max_n"), F.col("wind_max_sum")
    deviation = F.sqrt(F.greatest(F.col("wind_max_squares") - total * total / n, F.lit(0.0)) / (n - 1))
    return (past.withColumns({"avg_temperature": F.try_divide("temp_max_sum", "temp_max_n"), "avg_wind_speed": F.try_divide(total, n)})
            .where(plausible(bounds))
            .select(*MONTH, "year", F.col("avg_temperature").alias("temp_mean"), F.col("avg_wind_speed").alias("wind_mean"),
                    F.when(n > 1, deviation).alias("wind_std"), (F.col("alerts") / F.col("n")).alias("alert_probability")))


def backtest_rules(days: DataFrame, rules: AnomalyRules = AnomalyRules(), bands: AlertBands = AlertBands()) -> DataFrame:
    """Days of each city and year that the rules would have reported, judged by the years before.

    ``days`` holds one row per city and day. Columns: country, city, ``year``, ``days`` (judged ones) and
    how many of them count as ``temperature``, ``wind`` and ``alert`` anomalies, each day once."""
    dated = days.dropna(subset=["country", "city", "day"]).withColumns({"month": F.month("day"), "year": F.year("day")})
    judged = dated.join(earlier_baselines(dated), [*MONTH, "year"])
    above = lambda a, b: F.round(a, DECIMALS) > F.round(b, DECIMALS)
    outcomes: list[Column] = [
        above(F.abs(F.col("temp_max") - F.col("temp_mean")), F.lit(rules.temp_delta)),
        above(F.col("wind_max"), F.col("wind_mean") + rules.wind_sigmas * F.col("wind_std")),
        (wind_alert_level("wind_max", bands) != "level_0") & above(F.lit(rules.max_probability), F.col("alert_probability"))]
    found = judged.select("country", "city", "year", F.when(any_true(*outcomes), anomaly_type(*outcomes)).alias("_type"))
    return found.groupBy("country", "city", "year").agg(
        F.count("*").alias("days"), *[F.count_if(F.col("_type") == t).alias(t) for t in (TYPE_TEMPERATURE, TYPE_WIND, TYPE_ALERT)])
