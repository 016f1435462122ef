"""Declared schemas, one per dataset. Nothing in the package infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A topic record as stored or read from a broker: offset, partition, arrival time, JSON text.
TOPIC_RECORD = _struct(
    ("msg_offset", _L), ("msg_partition", _I), ("msg_time", _TS), ("value", _S)
)

# Fields of a live reading message. Every field is decoded as text first and cast
# afterwards, so one badly typed field (a coordinate sent as a JSON string, say)
# cannot blank out the rest of the record.
READING_FIELDS = (
    "city", "country", "latitude", "longitude",
    "temperature", "windspeed", "winddirection", "time",
)
READING_NUMERIC = ("latitude", "longitude", "temperature", "windspeed", "winddirection")

# Fields of a daily history message.
HISTORY_FIELDS = ("city", "country", "date", "temp_max", "temp_min", "wind_max")
HISTORY_NUMERIC = ("temp_max", "temp_min", "wind_max")

DECODED_READING = _struct(
    ("msg_offset", _L), ("msg_time", _TS), ("city", _S), ("country", _S),
    ("latitude", _D), ("longitude", _D), ("temperature", _D), ("windspeed", _D),
    ("winddirection", _D), ("time", _S), ("event_time", _TS),
)

# A graded reading; the graded topic carries these fields after msg_offset.
GRADED_READING = _struct(
    ("msg_offset", _L), ("city", _S), ("country", _S), ("latitude", _D), ("longitude", _D),
    ("temperature", _D), ("windspeed", _D), ("event_time", _TS),
    ("wind_alert_level", _S), ("heat_alert_level", _S),
)
GRADED_MESSAGE_FIELDS = tuple(f.name for f in GRADED_READING.fields[1:])

DECODED_HISTORY = _struct(
    ("msg_offset", _L), ("city", _S), ("country", _S), ("date", _S), ("day", _DT),
    ("temp_max", _D), ("temp_min", _D), ("wind_max", _D),
)

# The landed history table (raw date text, as the topic carries it).
HISTORY_TABLE = _struct(
    ("city", _S), ("country", _S), ("date", _S),
    ("temp_max", _D), ("temp_min", _D), ("wind_max", _D),
)

# The daily history after its repair.
CLEAN_HISTORY = _struct(
    ("msg_offset", _L), ("country", _S), ("city", _S), ("day", _DT),
    ("temp_max", _D), ("temp_min", _D), ("wind_max", _D), ("converted", T.BooleanType()),
)

SEASONAL_PROFILE = _struct(
    ("country", _S), ("city", _S), ("month", _I),
    ("avg_temperature", _D), ("avg_wind_speed", _D), ("alert_probability", _D),
)

ENRICHED_STATS = (
    "temp_std", "wind_std", "temp_min", "temp_max", "wind_min", "wind_max",
    "temp_median", "temp_q25", "temp_q75", "wind_median", "wind_q25", "wind_q75",
)
ENRICHED_PROFILE = T.StructType(
    SEASONAL_PROFILE.fields + [T.StructField(n, _D, True) for n in ENRICHED_STATS]
)

# Mergeable statistics behind the enriched profile.
PROFILE_STATE = T.StructType(_struct(("country", _S), ("city", _S), ("month", _I), ("days", _L), ("alerts", _L)).fields + [
    T.StructField(f"{measure}_{name}", t, True) for measure in ("temp", "wind")
    for name, t in (("n", _L), ("mean", _D), ("squares", _D), ("min", _D), ("max", _D), ("sketch", T.BinaryType()))
])

BASELINE = _struct(
    ("country", _S), ("city", _S), ("month", _I), ("temp_mean", _D),
    ("wind_mean", _D), ("wind_std", _D), ("alert_probability", _D),
)

ANOMALY = _struct(
    ("msg_offset", _L), ("city", _S), ("country", _S), ("event_time", _TS),
    ("variable", _S), ("observed_value", _D), ("expected_value", _D),
)
ANOMALY_MESSAGE_FIELDS = tuple(f.name for f in ANOMALY.fields[1:])
ANOMALY_ARCHIVE = T.StructType(ANOMALY.fields + [
    T.StructField("year", _I, True), T.StructField("month", _I, True),
])

WINDOW_STATS = _struct(
    ("window_start", _TS), ("window_end", _TS), ("latitude", _D), ("longitude", _D),
    ("total_wind_alerts", _L), ("total_heat_alerts", _L),
    ("avg_temperature", _D), ("min_temperature", _D), ("max_temperature", _D),
)

# A change of a city's alert level, as notified.
LEVEL_CHANGE = _struct(
    ("measure", _S), ("country", _S), ("city", _S), ("event_time", _TS), ("old_level", _S), ("new_level", _S), ("value", _D),
)

# One row of a dashboard list as it stood after a micro-batch.
FEED_ENTRY = _struct(
    ("batch_id", _L), ("feed", _S), ("rank", _I), ("msg_offset", _L), ("msg_time", _TS), ("city", _S), ("country", _S),
    ("event_time", _TS), ("temperature", _D), ("windspeed", _D), ("wind_alert_level", _S), ("heat_alert_level", _S),
    ("variable", _S), ("observed_value", _D), ("expected_value", _D),
)

# Provider payloads, with only the fields the jobs read. Leaves are decoded as text and
# cast afterwards, so one oddly typed value cannot blank out a whole response.
GEOCODER_PAYLOAD = _struct(
    ("results", T.ArrayType(_struct(("latitude", _S), ("longitude", _S)))),
)
CURRENT_PAYLOAD = _struct(
    ("current_weather", _struct(
        ("temperature", _S), ("windspeed", _S), ("winddirection", _S), ("time", _S),
    )),
)
ARCHIVE_PAYLOAD = _struct(
    ("daily", _struct(
        ("time", T.ArrayType(_S)),
        ("temperature_2m_max", T.ArrayType(_S)),
        ("temperature_2m_min", T.ArrayType(_S)),
        ("windspeed_10m_max", T.ArrayType(_S)),
    )),
)

# Stored provider responses.
PLACES = _struct(
    ("place_id", _L), ("feed", _S), ("city", _S), ("country", _S),
    ("latitude", _D), ("longitude", _D), ("added_at", _TS),
)
GEOCODER_RESPONSES = _struct(
    ("request_id", _L), ("city", _S), ("country", _S), ("requested_at", _TS), ("payload", _S),
)
CURRENT_RESPONSES = _struct(
    ("poll_id", _L), ("city", _S), ("country", _S), ("latitude", _D), ("longitude", _D),
    ("polled_at", _TS), ("payload", _S),
)
ARCHIVE_RESPONSES = _struct(
    ("request_id", _L), ("city", _S), ("country", _S), ("latitude", _D), ("longitude", _D),
    ("start_date", _S), ("end_date", _S), ("requested_at", _TS), ("payload", _S),
)

TABLE_SCHEMAS = {
    "weather_messages": TOPIC_RECORD,
    "history_messages": TOPIC_RECORD,
    "places": PLACES,
    "geocoder_responses": GEOCODER_RESPONSES,
    "current_responses": CURRENT_RESPONSES,
    "archive_responses": ARCHIVE_RESPONSES,
}

