"""Shaping of stored provider responses into places, readings and history days.

The pollers and the history downloader fetch JSON from a weather provider; these
operators turn tables of such stored responses into the rows and topic messages the
jobs consume. Fetching itself is outside the package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions.jsoncodec import to_json_message
from stratocast.functions.timeparse import parse_day
from stratocast.schemas import ARCHIVE_PAYLOAD, CURRENT_PAYLOAD, GEOCODER_PAYLOAD

REASON_NO_RESPONSE, REASON_NO_HIT = "no_response", "no_hit"
NAME_KEYS = ("city", "country")


def latest_responses(responses: DataFrame, keys: tuple[str, ...] = NAME_KEYS,
                     order: tuple[str, ...] = ("requested_at", "request_id")) -> DataFrame:
    """The latest response per key by ``order`` (a partial max over a struct, so a
    place asked many times is reduced map-side)."""
    rest = [c for c in responses.columns if c not in keys and c not in order]
    best = responses.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in (*order, *rest)])


def first_hit(payload: str = "payload") -> tuple:
    """(latitude, longitude) of the first element of the payload's ``results`` array;
    NULL when results is missing, empty or not an array, or the hit lacks a value."""
    parsed = F.from_json(F.col(payload), GEOCODER_PAYLOAD)
    hit = F.get(parsed.getField("results"), 0)
    return hit.getField("latitude").try_cast("double"), hit.getField("longitude").try_cast("double")


def resolve_locations(places: DataFrame, geocoder: DataFrame) -> DataFrame:
    """Each configured city place with the coordinates of its geocoder response's first
    hit. The response matches on exact city and country; of several, the latest by
    requested_at (then request_id) wins. The place's own spelling is kept."""
    lat, lon = first_hit()
    resolved = latest_responses(geocoder).select(
        *NAME_KEYS, lat.alias("latitude"), lon.alias("longitude"), F.lit(True).alias("_answered"))
    city_places = places.filter(F.col("feed") == "city").select("place_id", *NAME_KEYS)
    return city_places.join(resolved, list(NAME_KEYS), "left").select(
        "place_id", "city", "country", "latitude", "longitude", "_answered")


def resolve_misses(resolved: DataFrame) -> DataFrame:
    """Resolved places without coordinates, with the reason: no_response when no
    geocoder response matched the place, otherwise no_hit."""
    reason = F.when(F.col("_answered").isNull(), F.lit(REASON_NO_RESPONSE)).otherwise(F.lit(REASON_NO_HIT))
    return (resolved.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
            .select("place_id", "city", "country", reason.alias("reason")))


def parse_current(payload: str = "payload"):
    """The payload's ``current_weather`` object with its fields as text, NULL when the
    payload has none (an error response)."""
    return F.from_json(F.col(payload), CURRENT_PAYLOAD).getField("current_weather")


def flatten_current(responses: DataFrame) -> DataFrame:
    """Current-weather responses -> reading rows: temperature, windspeed, winddirection
    and time from ``current_weather`` with the *requested* location attached. Responses
    without a current_weather object give no row; coordinate-feed polls keep NULL city
    and country. A payload is parsed once: the filter does not move below the generator."""
    return (responses.select("poll_id", "city", "country", "latitude", "longitude",
                             F.explode(F.array(parse_current())).alias("_cw"))
            .filter(F.col("_cw").isNotNull())
            .select("poll_id", "city", "country", "latitude", "longitude",
                    *[F.col(f"_cw.{c}").try_cast("double").alias(c)
                      for c in ("temperature", "windspeed", "winddirection")],
                    F.col("_cw.time").alias("time")))


def poll_messages(readings: DataFrame) -> DataFrame:
    """The live topic messages of both pollers, merged into one stream of rows.

    City feed (city present): city, country, latitude, longitude, temperature,
    windspeed, winddirection, time with coordinates as JSON numbers. Coordinate feed
    (no city): latitude and longitude as JSON strings, then the same four fields.
    Missing measures are written as JSON null. Every row of both feeds is kept, in one scan.
    """
    measures = ("temperature", "windspeed", "winddirection", "time")
    named = F.col("city").isNotNull()
    city = to_json_message("city", "country", "latitude", "longitude", *measures, keep_nulls=True)
    coords = to_json_message(F.col("latitude").cast("string").alias("latitude"),
                             F.col("longitude").cast("string").alias("longitude"), *measures, keep_nulls=True)
    return readings.select("poll_id", F.when(named, "city").otherwise("coords").alias("feed"), F.when(named, city).otherwise(coords).alias("value"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of feeds by column name; columns a feed lacks are NULL."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def explode_daily(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive responses -> one row per element of ``daily.time`` (``pos`` from 0),
    zipping temperature_2m_max, temperature_2m_min and windspeed_10m_max by position.
    A shorter or missing measure array gives NULL; responses without daily or time
    give no row. Columns named in ``keep`` are carried through behind.

    The measure arrays are clipped to the length of ``time`` and zipped with it, and
    only the zipped elements are exploded, so an output row never carries the whole
    arrays of its response.
    """
    daily = F.from_json(F.col("payload"), ARCHIVE_PAYLOAD).getField("daily")
    n = F.size(F.col("_d.time"))

    def clipped(name: str):
        arr = F.coalesce(F.col(f"_d.{name}"), F.array().cast("array<string>"))
        return F.transform(F.slice(arr, 1, n), lambda v: v.try_cast("double"))

    with_time = (responses.select("request_id", "city", "country", *keep, F.explode(F.array(daily)).alias("_d"))
                 .filter(F.col("_d.time").isNotNull()))
    arrays = with_time.select(
        "request_id", "city", "country", *keep, F.col("_d.time").alias("date"),
        clipped("temperature_2m_max").alias("temp_max"),
        clipped("temperature_2m_min").alias("temp_min"),
        clipped("windspeed_10m_max").alias("wind_max"),
    )
    zipped = F.arrays_zip("date", "temp_max", "temp_min", "wind_max")
    exploded = arrays.select("request_id", "city", "country", *keep,
                             F.posexplode(zipped).alias("pos", "_e"))
    return exploded.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "city", "country",
        *[F.col(f"_e.{c}").alias(c) for c in ("date", "temp_max", "temp_min", "wind_max")], *keep,
    )


def history_range(days: DataFrame, start: str = "2014-01-01", end: str | None = None) -> DataFrame:
    """Exploded days whose date is a valid yyyy-MM-dd date within [start, end], with
    ``date`` as a DATE. Without ``end`` the range is open-ended."""
    day = parse_day(F.col("date"))
    cond = day >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    return days.withColumn("date", day).filter(cond)


def history_messages(days: DataFrame) -> DataFrame:
    """History topic messages (one per city and day): city, country, date as
    yyyy-MM-dd, temp_max, temp_min, wind_max, missing measures as JSON null."""
    return days.select(
        "request_id", "pos",
        to_json_message("city", "country", F.date_format("date", "yyyy-MM-dd").alias("date"),
                        "temp_max", "temp_min", "wind_max", keep_nulls=True).alias("value"),
    )
