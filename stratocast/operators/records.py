"""Climate records: hottest day, coldest day and strongest wind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _arg_best(measure: str, highest: bool) -> Column:
    """A min over structs led by the (possibly negated) measure, then day, country and
    city, each with NULLs last; NULL measures are skipped."""
    lead = -F.col(measure) if highest else F.col(measure)
    ordered = F.struct(
        lead.alias("m"),
        F.col("day").isNull().alias("day_null"), F.col("day").alias("d"),
        F.col("country").isNull().alias("country_null"), F.col("country").alias("co"),
        F.col("city").isNull().alias("city_null"), F.col("city").alias("ci"),
    )
    return F.min(F.when(F.col(measure).isNotNull(), ordered))


def _record(best: str, highest: bool) -> Column:
    value = -F.col(f"{best}.m") if highest else F.col(f"{best}.m")
    return F.when(F.col(best).isNotNull(),
                  F.struct(F.col(f"{best}.d").alias("date"), value.alias("value")))


def climate_records(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Hottest day (highest temp_max), coldest day (lowest temp_min) and strongest wind
    (highest wind_max), each as struct<date, value>; NULL measures are ignored and
    repeated rows change nothing.

    Ties go to the earliest day (NULL days last), then country, then city. With no
    ``by`` the result is one row over the whole history, labelled with the hottest
    row's city and country, and no row for an empty history; with ``by`` it is one
    row per group, a record NULL when its measure is NULL throughout the group.

    One aggregate computes all three records (a partial min per task, merged), so
    the history is scanned once and never sorted.
    """
    aggs = [
        _arg_best("temp_max", True).alias("_hot"),
        _arg_best("temp_min", False).alias("_cold"),
        _arg_best("wind_max", True).alias("_wind"),
    ]
    out = (history.groupBy(*by) if by else history.groupBy()).agg(
        *aggs, F.count(F.lit(1)).alias("_rows"))
    records = [
        _record("_hot", True).alias("hottest_day"),
        _record("_cold", False).alias("coldest_day"),
        _record("_wind", True).alias("strongest_wind"),
    ]
    if by:
        return out.select(*by, *records)
    return out.filter(F.col("_rows") > 0).select(
        F.col("_hot.ci").alias("city"), F.col("_hot.co").alias("country"), *records)


def _single_record(history: DataFrame, measure: str, highest: bool, name: str,
                   by: tuple[str, ...]) -> DataFrame:
    best = _arg_best(measure, highest).alias("_best")
    out = (history.groupBy(*by) if by else history.groupBy()).agg(best, F.count(F.lit(1)).alias("_rows"))
    cols = [*by] if by else [F.col("_best.ci").alias("city"), F.col("_best.co").alias("country")]
    if not by:
        out = out.filter(F.col("_rows") > 0)
    return out.select(*cols, _record("_best", highest).alias(name))


def hottest_day(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The day of the highest non-NULL temp_max, as struct<date, value>, with its city
    and country (or per group with ``by``); ties as in ``climate_records``."""
    return _single_record(history, "temp_max", True, "hottest_day", by)


def coldest_day(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The day of the lowest non-NULL temp_min; see ``hottest_day``."""
    return _single_record(history, "temp_min", False, "coldest_day", by)


def strongest_wind(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The day of the highest non-NULL wind_max; see ``hottest_day``."""
    return _single_record(history, "wind_max", True, "strongest_wind", by)
