"""Jobs over the live readings topic: decoding, grading, graded messages, window
statistics, dashboard feeds and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratocast.config import AlertBands
from stratocast.operators import feeds, quality, serving, windows
from stratocast.operators.dedupe import earliest_copies
from stratocast.operators.encode import graded_messages
from stratocast.plans import inputs
from stratocast.plans.history import dedupe_history_job
from stratocast.plans.sqlparts import DECODED_HISTORY_CTE, DECODED_READINGS_CTE, GRADED_CTE
from stratocast.plans.workspace import use_utc, work_path
from stratocast.schemas import GRADED_READING

GRADED_COLUMNS = tuple(f.name for f in GRADED_READING.fields)


def decode_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every live record as typed reading fields with a parsed UTC event time."""
    use_utc(spark)
    return inputs.readings(spark, root)


DECODE_READINGS_SQL = "WITH " + DECODED_READINGS_CTE + """
SELECT msg_offset, msg_time, city, country, latitude, longitude, temperature, windspeed,
       winddirection, time, event_time FROM decoded"""


def grade_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every live record graded: wind and heat alert levels, a missing measure graded
    level_2. This is the batch form of the live grading stream."""
    use_utc(spark)
    return inputs.graded(spark, root)


GRADE_READINGS_SQL = "WITH " + GRADED_CTE + """
SELECT msg_offset, city, country, latitude, longitude, temperature, windspeed, event_time,
       wind_alert_level, heat_alert_level FROM graded"""


def grade_readings_null_level_job(spark: SparkSession, root: str) -> DataFrame:
    """As grade_readings_job, but a missing measure leaves its level NULL."""
    use_utc(spark)
    return inputs.graded(spark, root, AlertBands(null_level=None))


GRADE_READINGS_NULL_LEVEL_SQL = "WITH " + GRADED_CTE + """
SELECT msg_offset, city, country, latitude, longitude, temperature, windspeed, event_time,
       CASE WHEN windspeed IS NOT NULL THEN wind_alert_level END AS wind_alert_level,
       CASE WHEN temperature IS NOT NULL THEN heat_alert_level END AS heat_alert_level
FROM graded"""


def encode_graded_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """The graded topic's message bodies, keyed by source offset."""
    use_utc(spark)
    return graded_messages(inputs.graded(spark, root))


def window_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 5-minute windows every minute per (latitude, longitude); both totals
    count the readings of the window, as the live window job does."""
    use_utc(spark)
    return windows.window_stats(inputs.graded(spark, root), totals="rows")


_WINDOWED = """,
_win AS (
  SELECT g.*, time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS window_start
  FROM graded g, range(5) r(k) WHERE event_time IS NOT NULL
)"""

WINDOW_STATS_SQL = "WITH " + GRADED_CTE + _WINDOWED + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, latitude, longitude,
       count(*) AS total_wind_alerts, count(*) AS total_heat_alerts,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM _win GROUP BY ALL"""


def window_stats_alert_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Sliding windows as window_stats_job, with totals counting actual alerts."""
    use_utc(spark)
    return windows.window_stats(inputs.graded(spark, root), totals="alerts")


WINDOW_STATS_ALERT_TOTALS_SQL = "WITH " + GRADED_CTE + _WINDOWED + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, latitude, longitude,
       count(*) FILTER (WHERE wind_alert_level <> 'level_0') AS total_wind_alerts,
       count(*) FILTER (WHERE heat_alert_level <> 'level_0') AS total_heat_alerts,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM _win GROUP BY ALL"""


def tumbling_window_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly non-overlapping windows per location with reading and alert counts."""
    use_utc(spark)
    return windows.window_stats(inputs.graded(spark, root), size="1 hour", slide="1 hour",
                                totals="alerts", with_readings=True)


TUMBLING_WINDOW_STATS_SQL = "WITH " + GRADED_CTE + """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, latitude, longitude,
       count(*) AS readings,
       count(*) FILTER (WHERE wind_alert_level <> 'level_0') AS total_wind_alerts,
       count(*) FILTER (WHERE heat_alert_level <> 'level_0') AS total_heat_alerts,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM graded WHERE event_time IS NOT NULL GROUP BY ALL"""


def latest_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard feed: the 50 most recently arrived graded readings, newest first."""
    use_utc(spark)
    g = inputs.graded(spark, root, keep=("msg_offset", "msg_time"))
    return feeds.latest_by_arrival(g)


LATEST_READINGS_SQL = "WITH " + GRADED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY msg_time DESC, msg_offset DESC) AS INTEGER) AS rank,
       msg_offset, msg_time, city, country, latitude, longitude, temperature, windspeed,
       event_time, wind_alert_level, heat_alert_level
FROM graded ORDER BY msg_time DESC, msg_offset DESC LIMIT 50"""


def recent_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart: the 20 latest readings, oldest first, indexed from 0."""
    use_utc(spark)
    g = inputs.graded(spark, root, keep=("msg_offset", "msg_time"))
    return feeds.recent_series(g)


RECENT_SERIES_SQL = "WITH " + GRADED_CTE + """,
_last AS (SELECT * FROM graded ORDER BY msg_time DESC, msg_offset DESC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY msg_time, msg_offset) - 1 AS INTEGER) AS idx,
       msg_offset, event_time, temperature, windspeed
FROM _last"""


def current_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest graded reading of each city by event time."""
    use_utc(spark)
    g = inputs.graded(spark, root, keep=("msg_offset", "msg_time"))
    return feeds.current_conditions(g)


CURRENT_CONDITIONS_SQL = "WITH " + GRADED_CTE + """
SELECT country, city, msg_offset, event_time, temperature, windspeed, wind_alert_level, heat_alert_level
FROM graded WHERE event_time IS NOT NULL AND city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, city
                           ORDER BY event_time DESC, msg_time DESC, msg_offset DESC) = 1"""


def dedupe_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Graded readings with resent polls removed: the earliest-arrived record of each
    (country, city, latitude, longitude, event_time)."""
    use_utc(spark)
    g = inputs.graded(spark, root, keep=("msg_offset", "msg_time"))
    keys = ("country", "city", "latitude", "longitude", "event_time")
    return earliest_copies(g, keys).select(*GRADED_COLUMNS)


DEDUPE_READINGS_SQL = "WITH " + GRADED_CTE + """
SELECT msg_offset, city, country, latitude, longitude, temperature, windspeed, event_time,
       wind_alert_level, heat_alert_level
FROM graded
QUALIFY row_number() OVER (PARTITION BY country, city, latitude, longitude, event_time
                           ORDER BY msg_time, msg_offset) = 1"""


def quarantine_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Live records unusable as readings, each with its first failing check, written
    to their own table and returned from it."""
    use_utc(spark)
    bad = quality.quarantine(inputs.live_records(spark, root))
    return quality.write_quarantine(spark, bad, work_path(spark, "quarantine"))


QUARANTINE_MESSAGES_SQL = "WITH " + DECODED_READINGS_CTE + """,
_why AS (
  SELECT d.msg_offset, d.msg_time, s.value,
         CASE WHEN s.j IS NULL THEN 'not_object'
              WHEN d.event_time IS NULL THEN 'no_time'
              WHEN d.latitude IS NULL OR d.longitude IS NULL THEN 'no_location'
              WHEN d.temperature IS NULL AND d.windspeed IS NULL THEN 'no_measure' END AS reason
  FROM decoded d JOIN _src s USING (msg_offset)
)
SELECT msg_offset, msg_time, reason, value FROM _why WHERE reason IS NOT NULL"""


def alert_level_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of wind and heat levels over all graded readings, with levels caused by
    a missing measure counted apart as ``missing``."""
    use_utc(spark)
    return quality.alert_level_counts(inputs.graded(spark, root))


ALERT_LEVEL_COUNTS_SQL = "WITH " + GRADED_CTE + """,
_levels AS (
  SELECT 'wind' AS measure, CASE WHEN windspeed IS NULL THEN 'missing' ELSE wind_alert_level END AS level FROM graded
  UNION ALL
  SELECT 'heat', CASE WHEN temperature IS NULL THEN 'missing' ELSE heat_alert_level END FROM graded
),
_all AS (
  SELECT * FROM (VALUES ('wind'), ('heat')) m(measure),
                (VALUES ('level_0'), ('level_1'), ('level_2'), ('missing')) l(level)
)
SELECT a.measure, a.level, count(x.level) AS readings
FROM _all a LEFT JOIN _levels x ON a.measure = x.measure AND a.level = x.level
GROUP BY ALL"""


def late_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Per city: readings, those arriving over ten minutes after their event time, and
    the worst delay in seconds."""
    use_utc(spark)
    return quality.late_readings(inputs.readings(spark, root))


LATE_READINGS_SQL = "WITH " + DECODED_READINGS_CTE + """,
_d AS (
  SELECT country, city,
         CAST(floor((epoch_us(msg_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay
  FROM decoded WHERE event_time IS NOT NULL
)
SELECT country, city, count(*) AS readings, count(*) FILTER (WHERE delay > 600) AS late_readings,
       max(delay) AS max_delay_seconds
FROM _d GROUP BY ALL"""


def daily_alert_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per city and UTC day: readings in each wind and heat level, temperature range."""
    use_utc(spark)
    return quality.daily_alert_summary(inputs.graded(spark, root))


DAILY_ALERT_SUMMARY_SQL = "WITH " + GRADED_CTE + """
SELECT country, city, CAST(event_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE wind_alert_level = 'level_0') AS wind_level_0,
       count(*) FILTER (WHERE wind_alert_level = 'level_1') AS wind_level_1,
       count(*) FILTER (WHERE wind_alert_level = 'level_2') AS wind_level_2,
       count(*) FILTER (WHERE heat_alert_level = 'level_0') AS heat_level_0,
       count(*) FILTER (WHERE heat_alert_level = 'level_1') AS heat_level_1,
       count(*) FILTER (WHERE heat_alert_level = 'level_2') AS heat_level_2,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM graded WHERE event_time IS NOT NULL GROUP BY ALL"""


def serve_daily_weather_job(spark: SparkSession, root: str) -> DataFrame:
    """One daily series per city: loaded history where it exists, live readings elsewhere."""
    use_utc(spark)
    return serving.serve_days(dedupe_history_job(spark, root), serving.live_days(inputs.graded(spark, root)))


SERVE_DAILY_WEATHER_SQL = "WITH " + GRADED_CTE + "," + DECODED_HISTORY_CTE + """,
_batch AS (
  SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1
),
_live AS (
  SELECT country, city, CAST(event_time AS DATE) AS day, max(temperature) AS temp_max, min(temperature) AS temp_min, max(windspeed) AS wind_max
  FROM graded WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT country, city, day, 'batch' AS source, temp_max, temp_min, wind_max FROM _batch
WHERE country IS NOT NULL AND city IS NOT NULL AND day IS NOT NULL
UNION ALL
SELECT country, city, day, 'live', temp_max, temp_min, wind_max FROM _live l
WHERE country IS NOT NULL AND city IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM _batch b WHERE b.country = l.country AND b.city = l.city AND b.day = l.day)"""
