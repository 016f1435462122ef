"""Dashboard feeds: the latest arrivals, a short chart series, and the current
conditions of each city.

"Latest" means arrival order (msg_time, then msg_offset), which is total because
offsets are unique; event times play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.config import FEED_SIZE, SERIES_SIZE


def _newest_first():
    return F.col("msg_time").desc(), F.col("msg_offset").desc()


def _oldest_first():
    return F.col("msg_time").asc(), F.col("msg_offset").asc()


def latest_by_arrival(df: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """The ``n`` latest-arrived rows, newest first, with ``rank`` 1 for the newest.

    Spark runs the order-and-limit as a per-partition top-n followed by a merge of
    at most n rows per partition, so no full sort or single-task collect happens;
    the rank is then numbered over those n rows only.
    """
    top = df.orderBy(*_newest_first()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first())))
    return ranked.select("rank", *df.columns).orderBy("rank")


def recent_series(df: DataFrame, n: int = SERIES_SIZE) -> DataFrame:
    """The ``n`` latest-arrived readings in ascending arrival order, ``idx`` 0 for the
    oldest of them: the temperature and wind series a chart draws."""
    top = df.orderBy(*_newest_first()).limit(n)
    idx = (F.row_number().over(Window.orderBy(*_oldest_first())) - 1).cast("int")
    return (top.withColumn("idx", idx)
            .select("idx", "msg_offset", "event_time", "temperature", "windspeed")
            .orderBy("idx"))


def current_conditions(graded: DataFrame) -> DataFrame:
    """The reading with the greatest event time per (country, city), the latest
    arrival winning ties; readings without event time or city are skipped.

    Computed as a max over a struct ordered by (event_time, msg_time, msg_offset): a
    partial aggregate, so a city with a large share of readings is reduced map-side
    instead of being gathered into one task as a window function would.
    """
    payload = ("msg_offset", "temperature", "windspeed", "wind_alert_level", "heat_alert_level")
    best = F.max(F.struct("event_time", "msg_time", *payload)).alias("_best")
    out = (graded.filter(F.col("event_time").isNotNull() & F.col("city").isNotNull())
           .groupBy("country", "city").agg(best))
    return out.select(
        "country", "city", "_best.msg_offset", "_best.event_time",
        *[f"_best.{c}" for c in payload[1:]],
    )
