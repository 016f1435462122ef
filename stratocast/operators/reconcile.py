"""Reconciliation of the loaded daily history with what the provider sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ("country", "city", "day")
MEASURES = ("temp_max", "temp_min", "wind_max")
NOT_LOADED, NOT_IN_SOURCE, DIFFERS = "not_loaded", "not_in_source", "differs"


def latest_source_days(days: DataFrame) -> DataFrame:
    """One row per city and ``date`` of the exploded archive ``days``: the one requested last
    (``requested_at``), then that with the largest request id and position. A partial maximum, so
    a city requested many times is reduced before the shuffle."""
    last = F.max(F.struct("requested_at", "request_id", "pos", *MEASURES)).alias("_last")
    return (days.groupBy("country", "city", F.col("date").alias("day")).agg(last)
            .select(*DAY_KEYS, *[f"_last.{m}" for m in MEASURES]))


def reconcile_days(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Days on which two histories disagree, with the measures of both.

    Both hold one row per country, city and day. Rows match on exactly equal keys; a NULL name
    matches nothing, so such rows are always reported as missing on the other side. ``status`` is
    ``not_loaded`` (source only), ``not_in_source`` (loaded only) or ``differs`` (NULL equals NULL)."""
    sides = {"source": source, "loaded": loaded}
    s, l = (df.select(*[F.col(k).alias(f"_{side}_{k}") for k in DAY_KEYS], *[F.col(m).alias(f"{side}_{m}") for m in MEASURES])
            for side, df in sides.items())
    keys = [F.col(f"_source_{k}") == F.col(f"_loaded_{k}") for k in DAY_KEYS]
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"source_{m}").eqNullSafe(F.col(f"loaded_{m}"))
    status = (F.when(F.col("_loaded_day").isNull(), NOT_LOADED).when(F.col("_source_day").isNull(), NOT_IN_SOURCE)
              .when(~same, DIFFERS))
    return (s.join(l, keys, "full").withColumn("status", status).where(F.col("status").isNotNull())
            .select(*[F.coalesce(f"_source_{k}", f"_loaded_{k}").alias(k) for k in DAY_KEYS], "status",
                    *[f"{side}_{m}" for m in MEASURES for side in sides]))
