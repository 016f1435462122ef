"""Jobs over stored provider responses: place resolution, current-weather readings
and their topic messages, and daily archive shaping into history messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators import coverage, ingest, quality, reconcile
from stratocast.operators.profiles import anomaly_baseline
from stratocast.plans import inputs
from stratocast.plans.history import dedupe_history_job, enriched_profile
from stratocast.plans.sqlparts import DECODED_HISTORY_CTE, DECODED_READINGS_CTE, ENRICHED_CTE
from stratocast.plans.workspace import materialize, use_utc, work_path
from stratocast.sinks.topics import publish
from stratocast.sources.topics import read_topic

# History download span: the full requested span, and the range kept for publishing
# in the range-limited download step.
HISTORY_START, HISTORY_END = "2014-01-01", "2026-12-31"
RANGE_START, RANGE_END = "2014-01-01", "2026-06-30"


def resolve_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Each configured city place with the coordinates of its first geocoder hit."""
    use_utc(spark)
    resolved = ingest.resolve_locations(inputs.table(spark, root, "places"),
                                        inputs.table(spark, root, "geocoder_responses"))
    return resolved.drop("_answered")


_RESOLVED_CTE = """
_geo AS (
  SELECT city, country, payload FROM geocoder_responses
  QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY requested_at DESC, request_id DESC) = 1
),
_hit AS (
  SELECT city, country,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.results') = 'ARRAY'
              THEN payload::JSON->'$.results[0]' END AS h
  FROM _geo
),
resolved AS (
  SELECT p.place_id, p.city, p.country,
         TRY_CAST(h->>'latitude' AS DOUBLE) AS latitude, TRY_CAST(h->>'longitude' AS DOUBLE) AS longitude,
         g.city IS NOT NULL AS answered
  FROM places p LEFT JOIN _hit g ON p.city = g.city AND p.country = g.country
  WHERE p.feed = 'city'
)"""

RESOLVE_LOCATIONS_SQL = "WITH " + _RESOLVED_CTE + """
SELECT place_id, city, country, latitude, longitude FROM resolved"""


def resolve_misses_job(spark: SparkSession, root: str) -> DataFrame:
    """Configured city places whose geocoding gives no coordinates, with the reason."""
    use_utc(spark)
    resolved = ingest.resolve_locations(inputs.table(spark, root, "places"),
                                        inputs.table(spark, root, "geocoder_responses"))
    return ingest.resolve_misses(resolved)


RESOLVE_MISSES_SQL = "WITH " + _RESOLVED_CTE + """
SELECT place_id, city, country, CASE WHEN answered THEN 'no_hit' ELSE 'no_response' END AS reason
FROM resolved WHERE latitude IS NULL OR longitude IS NULL"""


def flatten_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored current-weather responses of both feeds as reading rows."""
    use_utc(spark)
    return ingest.flatten_current(inputs.table(spark, root, "current_responses"))


FLATTEN_CURRENT_SQL = """
WITH _cw AS (
  SELECT poll_id, city, country, latitude, longitude,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.current_weather') = 'OBJECT'
              THEN payload::JSON->'$.current_weather' END AS cw
  FROM current_responses
)
SELECT poll_id, city, country, latitude, longitude,
       TRY_CAST(cw->>'temperature' AS DOUBLE) AS temperature,
       TRY_CAST(cw->>'windspeed' AS DOUBLE) AS windspeed,
       TRY_CAST(cw->>'winddirection' AS DOUBLE) AS winddirection,
       cw->>'time' AS time
FROM _cw WHERE cw IS NOT NULL"""


def poll_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the stored current-weather polls per requested location."""
    use_utc(spark)
    return quality.poll_quality(inputs.table(spark, root, "current_responses"))


POLL_QUALITY_SQL = """
WITH _cw AS (
  SELECT city, country, latitude, longitude, timezone('UTC', polled_at) AS polled_at,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.current_weather') = 'OBJECT'
              THEN payload::JSON->'$.current_weather' END AS cw
  FROM current_responses
),
_slots AS (
  SELECT city, country, latitude, longitude, cw->>'time' AS slot, cw IS NULL AS error, count(*) AS n,
         count(*) FILTER (WHERE cw IS NOT NULL AND TRY_CAST(cw->>'temperature' AS DOUBLE) IS NULL) AS nt,
         count(*) FILTER (WHERE cw IS NOT NULL AND TRY_CAST(cw->>'windspeed' AS DOUBLE) IS NULL) AS nw,
         min(polled_at) AS first_poll, max(polled_at) AS last_poll
  FROM _cw GROUP BY ALL
)
SELECT city, country, latitude, longitude, CAST(sum(n) AS BIGINT) AS polls,
       CAST(sum(CASE WHEN error THEN n ELSE 0 END) AS BIGINT) AS error_payloads,
       CAST(sum(nt) AS BIGINT) AS null_temperature, CAST(sum(nw) AS BIGINT) AS missing_windspeed,
       CAST(sum(CASE WHEN NOT error THEN n - 1 ELSE 0 END) AS BIGINT) AS repeated_slots,
       min(first_poll) AS first_poll, max(last_poll) AS last_poll
FROM _slots GROUP BY city, country, latitude, longitude"""


def poll_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """The live topic messages both pollers publish, built from stored responses,
    appended to a live topic (key: poll id) and returned from it."""
    use_utc(spark)
    msgs = ingest.poll_messages(ingest.flatten_current(inputs.table(spark, root, "current_responses")))
    topic = work_path(spark, "live_topic")
    publish(msgs, topic, key="poll_id")
    back = read_topic(spark, topic)
    feed = F.when(F.get_json_object("value", "$.city").isNotNull(), F.lit("city")).otherwise(F.lit("coords"))
    return back.select(F.col("key").cast("bigint").alias("poll_id"), feed.alias("feed"), "value")


def explode_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored archive responses as one row per day."""
    use_utc(spark)
    return ingest.explode_daily(inputs.table(spark, root, "archive_responses"))


_EXPLODED_CTE = """
_d AS (
  SELECT request_id, city, country,
         json_transform(payload, '{"daily": {"time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"],
                                   "temperature_2m_min": ["DOUBLE"], "windspeed_10m_max": ["DOUBLE"]}}').daily AS d
  FROM archive_responses WHERE json_valid(payload)
),
_t AS (
  SELECT request_id, city, country, d, generate_subscripts(d.time, 1) AS i FROM _d WHERE d.time IS NOT NULL
),
exploded AS (
  SELECT request_id, CAST(i - 1 AS INTEGER) AS pos, city, country, d.time[i] AS date,
         d.temperature_2m_max[i] AS temp_max, d.temperature_2m_min[i] AS temp_min,
         d.windspeed_10m_max[i] AS wind_max
  FROM _t
)"""

EXPLODE_DAILY_SQL = "WITH " + _EXPLODED_CTE + """
SELECT * FROM exploded"""


def archive_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation of the stored daily-archive responses, one row per response."""
    use_utc(spark)
    return quality.archive_quality(inputs.table(spark, root, "archive_responses"))


ARCHIVE_QUALITY_SQL = "WITH " + _EXPLODED_CTE + r""",
_heads AS (
  SELECT a.request_id, a.city, a.country, d.d.time IS NOT NULL AS has_daily,
         CAST(coalesce(len(d.d.time), 0) AS BIGINT) AS days,
         CAST(CASE WHEN d.d.time IS NULL THEN 0 ELSE
              (CASE WHEN coalesce(len(d.d.temperature_2m_max), 0) < len(d.d.time) THEN 1 ELSE 0 END)
            + (CASE WHEN coalesce(len(d.d.temperature_2m_min), 0) < len(d.d.time) THEN 1 ELSE 0 END)
            + (CASE WHEN coalesce(len(d.d.windspeed_10m_max), 0) < len(d.d.time) THEN 1 ELSE 0 END) END AS BIGINT)
           AS short_arrays
  FROM archive_responses a LEFT JOIN _d d USING (request_id)
),
_days AS (
  SELECT request_id, temp_max, temp_min, wind_max,
         CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date AS DATE) END AS day
  FROM exploded
),
_agg AS (
  SELECT request_id, count(*) FILTER (WHERE temp_max IS NULL) AS null_temp_max,
         count(*) FILTER (WHERE temp_min IS NULL) AS null_temp_min,
         count(*) FILTER (WHERE wind_max IS NULL) AS null_wind_max,
         count(*) FILTER (WHERE day IS NULL) AS bad_dates,
         min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days
  FROM _days GROUP BY request_id
)
SELECT h.request_id, h.city, h.country, h.has_daily, h.days, h.short_arrays,
       CAST(coalesce(a.null_temp_max, 0) AS BIGINT) AS null_temp_max,
       CAST(coalesce(a.null_temp_min, 0) AS BIGINT) AS null_temp_min,
       CAST(coalesce(a.null_wind_max, 0) AS BIGINT) AS null_wind_max,
       CAST(coalesce(a.bad_dates, 0) AS BIGINT) AS bad_dates, a.first_day, a.last_day,
       CAST(coalesce(datediff('day', a.first_day, a.last_day) + 1 - a.n_days, 0) AS BIGINT) AS missing_days
FROM _heads h LEFT JOIN _agg a USING (request_id)"""


def history_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Exploded archive days within the requested download range, each also published as one
    message to a history topic."""
    use_utc(spark)
    days = ingest.explode_daily(inputs.table(spark, root, "archive_responses"))
    kept = materialize(ingest.history_range(days, RANGE_START, RANGE_END), "history_days")
    publish(ingest.history_messages(kept), work_path(spark, "history_topic"))
    return kept


HISTORY_RANGE_SQL = "WITH " + _EXPLODED_CTE + r""",
_r AS (
  SELECT request_id, pos, city, country,
         CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date AS DATE) END AS date,
         temp_max, temp_min, wind_max
  FROM exploded
)
SELECT * FROM _r WHERE date BETWEEN DATE '2014-01-01' AND DATE '2026-06-30'"""


def history_from_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """History download: one history topic message per city and day over the full
    requested span, published to the history topic (key: request id and position)
    and returned from it."""
    use_utc(spark)
    days = ingest.explode_daily(inputs.table(spark, root, "archive_responses"))
    msgs = ingest.history_messages(ingest.history_range(days, HISTORY_START, HISTORY_END))
    topic = work_path(spark, "history_topic")
    publish(msgs.withColumn("key", F.concat_ws("/", "request_id", "pos")), topic, key="key")
    key = F.split(F.col("key"), "/")
    return read_topic(spark, topic).select(
        key[0].cast("bigint").alias("request_id"), key[1].cast("int").alias("pos"), "value")


def reconcile_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Check of the history load: days that the provider sent and the history topic lacks, holds
    with other values, or holds though the provider never sent them."""
    use_utc(spark)
    days = ingest.explode_daily(inputs.table(spark, root, "archive_responses"), keep=("requested_at",))
    sent = ingest.history_range(days, HISTORY_START, HISTORY_END)
    return reconcile.reconcile_days(reconcile.latest_source_days(sent),
                                    dedupe_history_job(spark, root).where(F.col("day").isNotNull()))


RECONCILE_HISTORY_SQL = "WITH " + DECODED_HISTORY_CTE + "," + _EXPLODED_CTE + r""",
_sent AS (
  SELECT e.country, e.city, TRY_CAST(e.date AS DATE) AS day, e.temp_max, e.temp_min, e.wind_max
  FROM exploded e JOIN archive_responses a USING (request_id)
  WHERE regexp_matches(e.date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(e.date AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2026-12-31'
  QUALIFY row_number() OVER (PARTITION BY e.country, e.city, e.date ORDER BY a.requested_at DESC, request_id DESC, e.pos DESC) = 1
),
_loaded AS (
  SELECT country, city, day, temp_max, temp_min, wind_max FROM hist WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1
)
SELECT coalesce(s.country, l.country) AS country, coalesce(s.city, l.city) AS city, coalesce(s.day, l.day) AS day,
       CASE WHEN l.day IS NULL THEN 'not_loaded' WHEN s.day IS NULL THEN 'not_in_source' ELSE 'differs' END AS status,
       s.temp_max AS source_temp_max, l.temp_max AS loaded_temp_max, s.temp_min AS source_temp_min,
       l.temp_min AS loaded_temp_min, s.wind_max AS source_wind_max, l.wind_max AS loaded_wind_max
FROM _sent s FULL JOIN _loaded l ON s.country = l.country AND s.city = l.city AND s.day = l.day
WHERE l.day IS NULL OR s.day IS NULL OR (s.temp_max, s.temp_min, s.wind_max) IS DISTINCT FROM (l.temp_max, l.temp_min, l.wind_max)"""


def place_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """What every configured place delivers on its way from geocoding to the anomaly baseline, so
    that places set up without any data stand out."""
    use_utc(spark)
    places = inputs.table(spark, root, "places")
    located = ingest.resolve_locations(places, inputs.table(spark, root, "geocoder_responses"))
    return coverage.place_coverage(
        places, located, ingest.flatten_current(inputs.table(spark, root, "current_responses")),
        inputs.readings(spark, root), inputs.history(spark, root), anomaly_baseline(enriched_profile(spark, root, "profile")))


PLACE_COVERAGE_SQL = "WITH " + DECODED_READINGS_CTE + "," + ENRICHED_CTE + "," + _RESOLVED_CTE + """,
_polls AS (
  SELECT city, country, latitude, longitude FROM current_responses
  WHERE json_valid(payload) AND json_type(payload::JSON, '$.current_weather') = 'OBJECT'
)
SELECT p.place_id, p.feed, p.city, p.country, coalesce(r.latitude, p.latitude) AS latitude, coalesce(r.longitude, p.longitude) AS longitude,
       (SELECT count(*) FROM _polls s WHERE (p.feed = 'city' AND s.city = p.city AND s.country = p.country)
          OR (p.feed = 'coords' AND s.city IS NULL AND s.latitude = p.latitude AND s.longitude = p.longitude)) AS polls,
       (SELECT count(*) FROM decoded s WHERE (p.feed = 'city' AND s.city = p.city AND s.country = p.country)
          OR (p.feed = 'coords' AND s.city IS NULL AND s.latitude = p.latitude AND s.longitude = p.longitude)) AS readings,
       (SELECT max(event_time) FROM decoded s WHERE (p.feed = 'city' AND s.city = p.city AND s.country = p.country)
          OR (p.feed = 'coords' AND s.city IS NULL AND s.latitude = p.latitude AND s.longitude = p.longitude)) AS last_event_time,
       (SELECT count(DISTINCT day) FROM hist s WHERE p.feed = 'city' AND s.city = p.city AND s.country = p.country) AS history_days,
       (SELECT count(*) FROM baseline s WHERE p.feed = 'city' AND s.city = p.city AND s.country = p.country) AS baseline_months
FROM places p LEFT JOIN resolved r USING (place_id)"""


def backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Work list of the history downloader: the date ranges that every configured city still lacks."""
    use_utc(spark)
    located = ingest.resolve_locations(inputs.table(spark, root, "places"), inputs.table(spark, root, "geocoder_responses"))
    return coverage.missing_ranges(located, inputs.history(spark, root), HISTORY_START, HISTORY_END)


BACKFILL_PLAN_SQL = "WITH " + DECODED_HISTORY_CTE + "," + _RESOLVED_CTE + """,
_cities AS (
  SELECT country, city, max(latitude) AS latitude, max(longitude) AS longitude FROM resolved
  WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY ALL
),
_missing AS (
  SELECT c.country, c.city, CAST(d AS DATE) AS day FROM _cities c, range(DATE '2014-01-01', DATE '2027-01-01', INTERVAL 1 DAY) r(d)
  EXCEPT SELECT country, city, day FROM hist
),
_runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY country, city ORDER BY day) AS INTEGER) AS run FROM _missing)
SELECT country, city, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       any_value(c.latitude) AS latitude, any_value(c.longitude) AS longitude
FROM _runs JOIN _cities c USING (country, city) GROUP BY country, city, run"""
