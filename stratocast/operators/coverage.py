"""What each configured place delivers, from polls to baseline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A place is known by its country and city or, without a city, by its coordinates.
IDENTITY = ("country", "city", "latitude", "longitude")
COUNTS = ("polls", "readings", "history_days", "baseline_months")


def identified(df: DataFrame, by_name: Column, coordinates: bool = True) -> DataFrame:
    """Rows with a complete identity, the columns of the other kind set to NULL. ``by_name`` tells the
    rows known by name; without ``coordinates`` there are no others."""
    names = {c: F.when(by_name, F.col(c)) for c in IDENTITY[:2]}
    points = {c: F.when(~by_name, F.col(c)) if coordinates else F.lit(None).cast("double") for c in IDENTITY[2:]}
    complete = F.col("country").isNotNull() & F.col("city").isNotNull()
    if coordinates:
        complete = complete | (F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return df.withColumns(names | points).where(complete)


def place_coverage(places: DataFrame, located: DataFrame, polls: DataFrame, readings: DataFrame,
                   history: DataFrame, baseline: DataFrame) -> DataFrame:
    """One row per place with its coordinates and the ``polls``, ``readings`` (with the
    ``last_event_time``), ``history_days`` and ``baseline_months`` that match it, 0 if none.

    City places match on exactly equal country and city and take their coordinates from ``located``.
    Coordinate places match rows without a city on equal latitude and longitude, and have no
    history. Places that share an identity each get its full counts: every source is reduced to a
    row per identity before it meets the places, so a hot city is combined map-side and no
    join multiplies rows."""
    named = F.col("city").isNotNull()
    one_day = identified(history, F.lit(True), coordinates=False).where(F.col("day").isNotNull())
    counted = [
        identified(polls, named).groupBy(*IDENTITY).agg(F.count("*").alias("polls")),
        identified(readings, named).groupBy(*IDENTITY).agg(F.count("*").alias("readings"), F.max("event_time").alias("last_event_time")),
        one_day.groupBy(*IDENTITY).agg(F.count_distinct("day").alias("history_days")),
        identified(baseline, F.lit(True), coordinates=False).groupBy(*IDENTITY).agg(F.count("*").alias("baseline_months")),
    ]
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted).groupBy(*IDENTITY).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("last_event_time").alias("last_event_time"))
    by_name = F.col("feed").eqNullSafe("city")
    keys = identified(places, by_name).select("place_id", *[F.col(c).alias(f"_{c}") for c in IDENTITY])
    matched = keys.join(totals, reduce(lambda a, b: a & b, [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in IDENTITY])).select(
        "place_id", *COUNTS, "last_event_time")
    found = located.select("place_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    own = lambda c, other: F.when(by_name, F.col(other)).otherwise(F.col(c)).alias(c)
    return places.join(found, "place_id", "left").join(matched, "place_id", "left").select(
        "place_id", "feed", "city", "country", own("latitude", "_lat"), own("longitude", "_lon"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[:2]], "last_event_time",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[2:]])


def missing_ranges(located: DataFrame, history: DataFrame, start: str, end: str) -> DataFrame:
    """The longest runs of days from ``start`` to ``end`` that no ``history`` row has, for every city
    of ``located`` (country, city, latitude, longitude), which may repeat a city.

    Columns: country, city, ``start_date``, ``end_date``, ``days``, latitude, longitude. A city
    without history misses the whole span. A city's loaded days are reduced to distinct ones
    first, so the window meets no more rows of a city than the span has days."""
    cities = (located.dropna(subset=["country", "city"]).groupBy("country", "city")
              .agg(F.max(F.struct("latitude", "longitude")).alias("_at")))
    low, high = F.lit(start).cast("date"), F.lit(end).cast("date")
    loaded = history.where(F.col("day").between(low, high)).select("country", "city", "day").distinct()
    # The days around the span bound its first and last gap.
    edges = cities.select("country", "city", F.explode(F.array(F.date_sub(low, 1), F.date_add(high, 1))).alias("day"))
    days = edges.unionByName(loaded.join(cities, ["country", "city"], "left_semi"))
    following = F.lead("day").over(Window.partitionBy("country", "city").orderBy("day"))
    gaps = days.withColumn("_next", following).where(F.datediff("_next", "day") > 1)
    return gaps.join(cities, ["country", "city"]).select(
        "country", "city", F.date_add("day", 1).alias("start_date"), F.date_sub("_next", 1).alias("end_date"),
        (F.datediff("_next", "day") - 1).cast("long").alias("days"), "_at.latitude", "_at.longitude")
