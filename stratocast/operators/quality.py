"""Data-quality reports over the live topic, the daily history and the stored provider
responses, and summaries that put live readings next to their baseline.

Every report is a grouped aggregate with map-side combining; none gathers a group's
rows into one task, so a city holding a large share of the records costs no more
than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.config import LATE_AFTER_SECONDS, LEVEL_0, LEVEL_1, LEVEL_2
from stratocast.functions.timeparse import calendar_month, parse_day
from stratocast.operators.decode import decode_readings
from stratocast.operators.ingest import parse_current
from stratocast.schemas import ARCHIVE_PAYLOAD, TOPIC_RECORD
from stratocast.sinks.tables import replace_table
from stratocast.sources.tables import read_table

REASON_NOT_OBJECT, REASON_NO_TIME = "not_object", "no_time"
REASON_NO_LOCATION, REASON_NO_MEASURE = "no_location", "no_measure"
# The quarantine table: the record's offset, arrival time and raw value; partitioned by reason.
QUARANTINE_TABLE = T.StructType([
    TOPIC_RECORD["msg_offset"], TOPIC_RECORD["msg_time"], TOPIC_RECORD["value"],
    T.StructField("reason", T.StringType(), True),
])


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def quarantine(records: DataFrame) -> DataFrame:
    """Live topic records that cannot be used as readings, with the first failing check:
    not_object (value not a JSON object), no_time (no usable event time), no_location
    (a coordinate missing) or no_measure (neither temperature nor windspeed)."""
    decoded = decode_readings(records, keep=("msg_offset", "msg_time", "value"),
                              object_flag="_is_object")
    reason = (F.when(~F.col("_is_object"), F.lit(REASON_NOT_OBJECT))
              .when(F.col("event_time").isNull(), F.lit(REASON_NO_TIME))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(REASON_NO_LOCATION))
              .when(F.col("temperature").isNull() & F.col("windspeed").isNull(), F.lit(REASON_NO_MEASURE)))
    return (decoded.select("msg_offset", "msg_time", reason.alias("reason"), "value")
            .filter(F.col("reason").isNotNull()))


def write_quarantine(spark: SparkSession, bad: DataFrame, path: str) -> DataFrame:
    """Store quarantined records in their own table, partitioned by reason, and return
    the table read back."""
    replace_table(bad, path, by=("reason",))
    return read_table(spark, path, QUARANTINE_TABLE).select(
        "msg_offset", "msg_time", "reason", "value")


def alert_level_counts(graded: DataFrame) -> DataFrame:
    """Readings per measure (wind, heat) and level (level_0, level_1, level_2 and
    missing), all eight rows present. A level_2 caused by a missing measure counts as
    missing, so each measure's four counts sum to the number of readings.

    One global aggregate (partial per task, one row per task to merge), then unpivot.
    """
    sums = []
    for measure, value, level in (("wind", "windspeed", "wind_alert_level"),
                                  ("heat", "temperature", "heat_alert_level")):
        present = F.col(value).isNotNull()
        for lv in (LEVEL_0, LEVEL_1, LEVEL_2):
            sums.append(_count_if(present & (F.col(level) == lv)).alias(f"{measure}:{lv}"))
        sums.append(_count_if(~present).alias(f"{measure}:missing"))
    wide = graded.agg(*sums)
    stack = ", ".join(f"'{c.split(':')[0]}', '{c.split(':')[1]}', `{c}`" for c in wide.columns)
    return wide.selectExpr(f"stack({len(wide.columns)}, {stack}) AS (measure, level, readings)")


def late_readings(readings: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (country, city): readings with an event time, how many arrived more than
    ``late_after`` seconds after it, and the largest delay in whole seconds (rounded
    down)."""
    delay = F.floor((F.unix_micros("msg_time") - F.unix_micros("event_time")) / F.lit(1_000_000))
    return (readings.filter(F.col("event_time").isNotNull())
            .withColumn("_delay", delay.cast("bigint"))
            .groupBy("country", "city")
            .agg(F.count(F.lit(1)).alias("readings"),
                 _count_if(F.col("_delay") > late_after).alias("late_readings"),
                 F.max("_delay").alias("max_delay_seconds")))


def daily_alert_summary(graded: DataFrame) -> DataFrame:
    """Per (country, city, UTC day of event time): readings, readings per wind and heat
    level, and the day's temperature range."""
    counts = [
        _count_if(F.col(f"{m}_alert_level") == lv).alias(f"{m}_{lv}")
        for m in ("wind", "heat") for lv in (LEVEL_0, LEVEL_1, LEVEL_2)
    ]
    return (graded.filter(F.col("event_time").isNotNull())
            .withColumn("day", F.to_date("event_time"))
            .groupBy("country", "city", "day")
            .agg(F.count(F.lit(1)).alias("readings"), *counts,
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature")))


def history_quality(history: DataFrame) -> DataFrame:
    """Per (country, city) of the decoded history: rows, distinct usable days, repeated
    rows (rows beyond the distinct (date, temp_max, temp_min, wind_max) tuples, NULL
    equal to NULL), unusable dates, missing measures, first and last day, and the
    calendar days between them with no row.

    Two aggregation levels: distinct tuples per city first (combined map-side, so
    repeated loads shrink before the shuffle), then one row per city.
    """
    tuples = (history.groupBy("country", "city", "date", "day", "temp_max", "temp_min", "wind_max")
              .agg(F.count(F.lit(1)).alias("_n")))
    per_city = tuples.groupBy("country", "city").agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("day").alias("distinct_days"),
        F.count(F.lit(1)).alias("_tuples"),
        F.sum(F.when(F.col("day").isNull(), F.col("_n")).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(F.col("temp_max").isNull(), F.col("_n")).otherwise(0)).alias("null_temp_max"),
        F.sum(F.when(F.col("temp_min").isNull(), F.col("_n")).otherwise(0)).alias("null_temp_min"),
        F.sum(F.when(F.col("wind_max").isNull(), F.col("_n")).otherwise(0)).alias("null_wind_max"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_city.select(
        "country", "city", F.col("row_count").cast("bigint").alias("row_count"), "distinct_days",
        (F.col("row_count") - F.col("_tuples")).cast("bigint").alias("repeated_rows"),
        *[F.col(c).cast("bigint").alias(c)
          for c in ("bad_dates", "null_temp_max", "null_temp_min", "null_wind_max")],
        "first_day", "last_day",
        F.coalesce(span - F.col("distinct_days"), F.lit(0)).cast("bigint").alias("missing_days"),
    )


def anomaly_summary(classified: DataFrame) -> DataFrame:
    """Per (country, city, month, anomaly type) present: anomalies, readings with an
    event time in that (country, city, month), and their ratio.

    Reads the classified readings once: one aggregate yields the reading count and
    the count of each type per (country, city, month), which are then unpivoted; no
    join of the report back to the readings is needed.
    """
    t = F.col("anomaly_type")
    per_month = (classified.filter(F.col("event_time").isNotNull())
                 .groupBy("country", "city", "month")
                 .agg(F.count(F.lit(1)).alias("readings"),
                      *[_count_if(F.col("is_anomaly") & (t == v)).alias(v)
                        for v in ("temperature", "wind", "alert")]))
    long = per_month.selectExpr(
        "country", "city", "month", "readings",
        "stack(3, 'temperature', temperature, 'wind', wind, 'alert', alert) AS (variable, anomalies)",
    ).filter(F.col("anomalies") > 0)
    return long.select(
        "country", "city", "month", "variable", "anomalies", "readings",
        (F.col("anomalies") / F.col("readings")).alias("rate"),
    )


def live_vs_baseline(graded: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per (country, city, calendar month of event time): live reading count, mean
    temperature and wind, share of readings with a wind alert, next to the baseline's
    expected values (NULL without a match) and the temperature gap."""
    live = (graded.filter(F.col("event_time").isNotNull())
            .withColumn("month", calendar_month("event_time"))
            .groupBy("country", "city", "month")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("temperature").alias("live_avg_temperature"),
                 F.avg("windspeed").alias("live_avg_windspeed"),
                 F.avg(F.when(F.col("wind_alert_level") != LEVEL_0, 1.0).otherwise(0.0))
                 .alias("live_alert_share")))
    base = baseline.select("country", "city", "month", "temp_mean", "wind_mean", "alert_probability")
    return live.join(base, ["country", "city", "month"], "left").select(
        "country", "city", "month", "readings", "live_avg_temperature", "live_avg_windspeed",
        "live_alert_share", "temp_mean", "wind_mean", "alert_probability",
        (F.col("live_avg_temperature") - F.col("temp_mean")).alias("temp_gap"),
    )


def poll_quality(responses: DataFrame) -> DataFrame:
    """Validation of stored current-weather polls per requested location (city,
    country, latitude, longitude; NULL names for the coordinate feed): polls, error
    payloads without a current_weather object, missing temperature or windspeed among
    the usable polls, polls repeating an already polled slot, and the first and last
    poll time.

    Two aggregation levels, both combined map-side: polls per (location, slot) first,
    then per location.
    """
    loc = ("city", "country", "latitude", "longitude")
    cw = responses.select(*loc, "polled_at", parse_current("payload").alias("_cw"))
    per_slot = cw.groupBy(*loc, F.col("_cw.time").alias("_slot"), F.col("_cw").isNull().alias("_error")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_cw").isNotNull() & F.col("_cw.temperature").try_cast("double").isNull(), 1)).alias("_nt"),
        F.count(F.when(F.col("_cw").isNotNull() & F.col("_cw.windspeed").try_cast("double").isNull(), 1)).alias("_nw"),
        F.min("polled_at").alias("_first"), F.max("polled_at").alias("_last"),
    )
    usable = ~F.col("_error")
    return per_slot.groupBy(*loc).agg(
        F.sum("_n").cast("bigint").alias("polls"),
        F.sum(F.when(F.col("_error"), F.col("_n")).otherwise(0)).cast("bigint").alias("error_payloads"),
        F.sum("_nt").cast("bigint").alias("null_temperature"),
        F.sum("_nw").cast("bigint").alias("missing_windspeed"),
        F.sum(F.when(usable, F.col("_n") - 1).otherwise(0)).cast("bigint").alias("repeated_slots"),
        F.min("_first").alias("first_poll"), F.max("_last").alias("last_poll"),
    )


def archive_quality(responses: DataFrame) -> DataFrame:
    """Validation of stored daily-archive responses, one row per response: whether it
    has a daily time array, the number of days, how many of the three measure arrays
    are shorter than the time array, NULL measures per day (a short array's missing
    tail counts as NULL), unusable dates, the first and last valid day, and the days
    between them with no element.

    Each payload is parsed once and all counts come from its own arrays, without a shuffle.
    """
    daily = F.from_json(F.col("payload"), ARCHIVE_PAYLOAD).getField("daily")
    n = F.coalesce(F.size("_d.time"), F.lit(0))
    measures = {"null_temp_max": "temperature_2m_max", "null_temp_min": "temperature_2m_min", "null_wind_max": "windspeed_10m_max"}
    sizes = [F.coalesce(F.size(f"_d.{a}"), F.lit(0)) for a in measures.values()]
    short = sum((F.when(size < n, 1).otherwise(0) for size in sizes), F.lit(0))
    usable = lambda a: F.size(F.filter(F.slice(f"_d.{a}", F.lit(1), n), lambda v: v.try_cast("double").isNotNull()))
    parsed = (responses.select("request_id", "city", "country", F.explode(F.array(daily)).alias("_d"))
              .withColumn("_days", F.array_compact(F.transform("_d.time", parse_day))))
    first, last = F.array_min("_days"), F.array_max("_days")
    counts = {"days": n, "short_arrays": F.when(n > 0, short).otherwise(0),
              **{name: n - F.coalesce(usable(a), F.lit(0)) for name, a in measures.items()},
              "bad_dates": n - F.coalesce(F.size("_days"), F.lit(0))}
    return parsed.select(
        "request_id", "city", "country", F.col("_d.time").isNotNull().alias("has_daily"),
        *[c.cast("bigint").alias(name) for name, c in counts.items()], first.alias("first_day"), last.alias("last_day"),
        F.coalesce(F.datediff(last, first) + 1 - F.size(F.array_distinct("_days")), F.lit(0)).cast("bigint").alias("missing_days"))


def rows_per_day(stores: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows of several stores per calendar day of their time column, one count per store; rows
    without a time count under a NULL day. All stores are counted in one aggregate."""
    rows = [df.select(F.to_date(time).alias("day"), F.lit(name).alias("_store")) for name, (df, time) in stores.items()]
    return reduce(DataFrame.union, rows).groupBy("day").agg(*[F.count_if(F.col("_store") == name).alias(name) for name in stores])
