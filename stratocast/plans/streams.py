"""Streaming jobs run over the live topic table, each to the end of its input, and
returned as what their sinks hold, read back as tables.

The live topic is the ``weather_messages`` table under the root folder; jobs that
exercise restarts or watermarks first replay it into a file topic of several
segments in arrival order, so the stream sees it over several micro-batches. Every
checkpoint, topic and table folder is fresh, under the shared work folder.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.config import WindowSpec
from stratocast.operators import quality
from stratocast.operators.decode import decode_anomaly_messages, decode_graded_messages, decode_notifications
from stratocast.operators.profiles import anomaly_baseline
from stratocast.plans import anomalies, inputs
from stratocast.plans.history import enriched_profile, write_enriched
from stratocast.plans.sqlparts import ENRICHED_CTE, GRADED_CTE, classified_cte
from stratocast.plans.workspace import materialize, use_utc, work_path
from stratocast.schemas import ANOMALY_ARCHIVE, ENRICHED_PROFILE, FEED_ENTRY, GRADED_READING, WINDOW_STATS
from stratocast.sinks.topics import arrival_ranges, replay
from stratocast.sources.tables import read_named_table, read_table
from stratocast.sources.topics import read_topic
from stratocast.streaming import drills
from stratocast.streaming.jobs import (
    graded_stream, graded_topic_stream, read_feeds, read_updates, run_anomalies, run_archive, run_feeds,
    run_grading, run_window_stats,
)
from stratocast.streaming.notify import run_notifications

GRADED_COLUMNS = tuple(f.name for f in GRADED_READING.fields)
WINDOW_COLUMNS = tuple(f.name for f in WINDOW_STATS.fields)
# Arrival-time ranges of a replayed topic, and micro-batches run before a drill's stop.
REPLAY_RANGES = 8
BATCHES_BEFORE_STOP = 3


def _live_topic(root: str) -> str:
    return f"{root}/weather_messages.parquet"


def _replayed(spark: SparkSession, root: str, work: str) -> tuple[str, int]:
    """The live topic replayed in arrival order, and the files a micro-batch takes so that
    a stream sees it in several."""
    topic = f"{work}/live"
    for part in arrival_ranges(inputs.live_records(spark, root), REPLAY_RANGES):
        replay(part, topic)
    return topic, -(-len(spark.read.parquet(topic).inputFiles()) // REPLAY_RANGES)


def _arrivals(spark: SparkSession, root: str, topic: str) -> Iterator[None]:
    """Let the live topic arrive at ``topic`` range by range, in arrival order."""
    for part in arrival_ranges(inputs.live_records(spark, root), REPLAY_RANGES):
        replay(part, topic)
        yield


def archive_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive job over the live topic: every graded reading appended to files
    partitioned by country and city, returned read back by the table root."""
    use_utc(spark)
    work = work_path(spark, "archive_readings")
    drills.run_to_end(lambda trigger: run_archive(
        spark, _live_topic(root), f"{work}/archive", f"{work}/checkpoint",
        starting="earliest", trigger=trigger))
    return read_table(spark, f"{work}/archive", GRADED_READING).select(*GRADED_COLUMNS)


ARCHIVE_READINGS_SQL = "WITH " + GRADED_CTE + """
SELECT msg_offset, NULLIF(city, '') AS city, NULLIF(country, '') AS country, latitude, longitude,
       temperature, windspeed, event_time, wind_alert_level, heat_alert_level
FROM graded"""


def _graded_topic(spark: SparkSession, source: str, work: str, files_a_batch: int | None = None) -> str:
    """Run the grading job over ``source``; with ``files_a_batch``, stop and restart it on the way."""
    topic = f"{work}/graded"

    def start(trigger):
        return run_grading(spark, source, topic, f"{work}/grading_checkpoint",
                           starting="earliest", trigger=trigger, max_files_per_trigger=files_a_batch)
    if files_a_batch:
        drills.stop_and_resume(start, BATCHES_BEFORE_STOP)
    else:
        drills.run_to_end(start)
    return topic


def publish_graded_job(spark: SparkSession, root: str) -> DataFrame:
    """Live grading job: every live record is read as a stream, graded and published to the
    graded topic; returns what the topic then holds."""
    use_utc(spark)
    topic = _graded_topic(spark, _live_topic(root), work_path(spark, "grading"))
    return decode_graded_messages(read_topic(spark, topic)).select(*GRADED_COLUMNS)


def grading_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Recovery drill of the live grading job: stop it after a few micro-batches,
    resume on the same checkpoint until the topic is drained, and return the distinct
    graded rows the graded topic holds, decoded and keyed by source offset."""
    use_utc(spark)
    work = work_path(spark, "grading_restart")
    source, files = _replayed(spark, root, work)
    topic = _graded_topic(spark, source, work, files)
    return decode_graded_messages(read_topic(spark, topic)).select(*GRADED_COLUMNS).distinct()


GRADING_RESTART_SQL = "WITH " + GRADED_CTE + """
SELECT msg_offset, city, country, latitude, longitude, temperature, windspeed, event_time,
       wind_alert_level, heat_alert_level FROM graded"""


PUBLISH_GRADED_SQL = GRADING_RESTART_SQL


def latest_updates(updates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The last emitted value of each key of an update-mode sink table (highest
    batch id; a micro-batch emits a key once). Each column is picked on its own: numbers and times
    are then aggregated by hash, where whole rows would be sorted twice."""
    rest = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return updates.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in rest])


def window_stats_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Recovery drill of the stateful window job: stop it after a few micro-batches,
    resume on the same checkpoint and return each window row's last emitted value."""
    use_utc(spark)
    work = work_path(spark, "window_restart")
    topic, files = _replayed(spark, root, work)
    drills.stop_and_resume(lambda trigger: run_window_stats(
        spark, topic, f"{work}/checkpoint", updates_path=f"{work}/updates",
        starting="earliest", trigger=trigger, max_files_per_trigger=files), BATCHES_BEFORE_STOP)
    return latest_updates(read_updates(spark, f"{work}/updates"), ("window_start", "window_end", "latitude", "longitude")).select(
        *WINDOW_COLUMNS)


WINDOW_STATS_RESTART_SQL = "WITH " + GRADED_CTE + """,
_win AS (
  SELECT g.*, time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS window_start
  FROM graded g, range(5) r(k) WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, latitude, longitude,
       count(*) AS total_wind_alerts, count(*) AS total_heat_alerts,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM _win GROUP BY ALL"""


PUBLISH_WINDOWS_SQL = WINDOW_STATS_RESTART_SQL


def publish_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """The live chain of grading job and stateful window job: the second reads the graded
    topic that the first publishes. Returns each window's last emitted row."""
    use_utc(spark)
    work = work_path(spark, "windows")
    graded = _graded_topic(spark, _live_topic(root), work)
    drills.run_to_end(lambda trigger: run_window_stats(
        spark, graded, f"{work}/checkpoint", updates_path=f"{work}/updates", starting="earliest",
        trigger=trigger, graded_source=True))
    return latest_updates(read_updates(spark, f"{work}/updates"),
                          ("window_start", "window_end", "latitude", "longitude")).select(*WINDOW_COLUMNS)


def window_stats_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every changed window row that the stateful window job emits, with its micro-batch. The
    topic arrives range by range; the job is stopped after each and resumes on its checkpoint."""
    use_utc(spark)
    work = work_path(spark, "window_updates")
    topic = f"{work}/live"
    for _ in _arrivals(spark, root, topic):
        drills.run_to_end(lambda trigger: run_window_stats(
            spark, topic, f"{work}/checkpoint", updates_path=f"{work}/updates",
            starting="earliest", trigger=trigger))
    return read_updates(spark, f"{work}/updates").select("batch_id", *WINDOW_COLUMNS)


def window_stats_watermarked_job(spark: SparkSession, root: str) -> DataFrame:
    """The window job with a ten-minute watermark over the topic replayed in arrival
    order, each range of arrival time drained before the next one is written: closed windows
    only, readings later than the watermark dropped. Repeated runs give the same windows."""
    use_utc(spark)
    work = work_path(spark, "window_watermarked")
    topic = f"{work}/live"
    for _ in _arrivals(spark, root, topic):
        drills.run_to_end(lambda trigger: run_window_stats(
            spark, topic, f"{work}/checkpoint", window=WindowSpec(), watermark="10 minutes",
            output_path=f"{work}/windows", starting="earliest", trigger=trigger))
    return read_table(spark, f"{work}/windows", WINDOW_STATS).select(*WINDOW_COLUMNS)


def _baseline_snapshot(spark: SparkSession, table: str, version: int) -> DataFrame:
    b = anomaly_baseline(read_named_table(spark, table, ENRICHED_PROFILE))
    snap = materialize(b.withColumn("baseline_version", F.lit(version)), "baseline")
    return snap


def _run_anomaly_chain(spark: SparkSession, root: str) -> str:
    """Run the live chain of jobs end to end into a fresh work folder and return it."""
    work = work_path(spark, "anomaly_chain")
    graded_topic = _graded_topic(spark, _live_topic(root), work)
    enriched = f"{work}/enriched"
    write_enriched(spark, enriched_profile(spark, root, "profile"), enriched)
    baseline = _baseline_snapshot(spark, enriched, 1).drop("baseline_version")
    drills.run_to_end(lambda trigger: run_anomalies(
        spark, graded_topic_stream(spark, graded_topic), baseline, f"{work}/anomaly_topic",
        f"{work}/anomalies", f"{work}/anomaly_checkpoints", trigger=trigger))
    return work


def archive_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """The live chain end to end: the grading job publishes the graded topic, the
    enrichment job writes the enriched profile, and the anomaly job joins the graded
    topic to that baseline and fans anomalies out to the anomaly topic and to files
    partitioned by country, city, year and month; returns the file archive read back."""
    use_utc(spark)
    work = _run_anomaly_chain(spark, root)
    return read_table(spark, f"{work}/anomalies", ANOMALY_ARCHIVE).select(
        *[f.name for f in ANOMALY_ARCHIVE.fields])


def anomaly_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """The same chain's other sink: the anomaly topic read back, one JSON message
    per anomaly keyed by source offset."""
    use_utc(spark)
    work = _run_anomaly_chain(spark, root)
    return read_topic(spark, f"{work}/anomaly_topic").select(
        F.col("key").cast("bigint").alias("msg_offset"), "value")


def publish_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly job's report as its topic holds it, decoded. The same run also appends
    the anomalies to the file archive."""
    use_utc(spark)
    work = _run_anomaly_chain(spark, root)
    return decode_anomaly_messages(read_topic(spark, f"{work}/anomaly_topic"))


PUBLISH_ANOMALIES_SQL = anomalies.DETECT_ANOMALIES_SQL

ARCHIVE_ANOMALIES_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + classified_cte("baseline") + """
SELECT msg_offset, NULLIF(city, '') AS city, NULLIF(country, '') AS country, event_time, variable,
       observed_value, expected_value, CAST(year(event_time) AS INTEGER) AS year,
       CAST(month(event_time) AS INTEGER) AS month
FROM anomalies"""


def anomaly_job_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Recovery drill of the anomaly job: both sinks are stopped after a few
    micro-batches and resumed on their checkpoints until the topic is drained. The
    file archive must hold every anomaly exactly once; returns it read back."""
    use_utc(spark)
    work = work_path(spark, "anomaly_restart")
    topic, files = _replayed(spark, root, work)
    enriched = f"{work}/enriched"
    write_enriched(spark, enriched_profile(spark, root, "profile"), enriched)
    baseline = _baseline_snapshot(spark, enriched, 1).drop("baseline_version")

    def start(trigger):
        graded = graded_stream(spark, topic, starting="earliest", max_files_per_trigger=files)
        return run_anomalies(spark, graded, baseline, f"{work}/anomaly_topic", f"{work}/anomalies",
                             f"{work}/checkpoints", trigger=trigger)
    drills.stop_and_resume(start, BATCHES_BEFORE_STOP)
    return read_table(spark, f"{work}/anomalies", ANOMALY_ARCHIVE).select(
        *[f.name for f in ANOMALY_ARCHIVE.fields])


ANOMALY_JOB_RESTART_SQL = ARCHIVE_ANOMALIES_SQL


def reload_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Baseline reload: the anomaly job runs on the profile-basis enriched table over
    the first half of the topic's arrival time, the enrichment job replaces the table with
    the daily-basis profile, and the job is restarted on its checkpoint, adopting the
    new baseline for the second half. Returns the anomaly archive with the
    version of the baseline each anomaly was judged against."""
    use_utc(spark)
    work = work_path(spark, "reload_baseline")
    topic = f"{work}/live"
    earlier, later = arrival_ranges(inputs.live_records(spark, root), 2)
    enriched = f"{work}/enriched"
    keep = ("msg_offset", "baseline_version")

    def job(baseline: DataFrame):
        def start(trigger):
            graded = graded_stream(spark, topic, starting="earliest")
            return run_anomalies(spark, graded, baseline, f"{work}/anomaly_topic",
                                 f"{work}/anomalies", f"{work}/checkpoints",
                                 trigger=trigger, keep=keep)
        return start

    write_enriched(spark, enriched_profile(spark, root, "profile"), enriched)
    replay(earlier, topic)
    drills.run_to_end(job(_baseline_snapshot(spark, enriched, 1)))
    write_enriched(spark, enriched_profile(spark, root, "daily"), enriched)
    replay(later, topic)
    drills.run_to_end(job(_baseline_snapshot(spark, enriched, 2)))
    schema = T.StructType(ANOMALY_ARCHIVE.fields + [T.StructField("baseline_version", T.IntegerType())])
    return read_table(spark, f"{work}/anomalies", schema).select(*[f.name for f in schema.fields])


def dashboard_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's lists of the newest 50 readings and anomalies, as they stood after every
    micro-batch. The topic arrives range by range; the job is stopped after each and resumes on its
    checkpoint."""
    use_utc(spark)
    work = work_path(spark, "feeds")
    baseline = anomalies.baseline(spark, root)
    for _ in _arrivals(spark, root, f"{work}/live"):
        drills.run_to_end(lambda trigger: run_feeds(
            spark, f"{work}/live", baseline, f"{work}/feeds", f"{work}/checkpoint", starting="earliest", trigger=trigger))
    return read_feeds(spark, f"{work}/feeds").select(*[f.name for f in FEED_ENTRY.fields if f.name != "msg_time"])


def run_live_layer(spark: SparkSession, source: str, baseline: DataFrame, work: str,
                   files_a_batch: int | None = None) -> dict[str, tuple[DataFrame, str]]:
    """Run the whole live layer over ``source``: the grading job publishes the graded topic, to which
    the window, archive and anomaly jobs subscribe, each on its own checkpoint. Returns every store
    with its time column. With ``files_a_batch``, every job is stopped and restarted on the way."""
    run = (lambda start: drills.stop_and_resume(start, BATCHES_BEFORE_STOP)) if files_a_batch else drills.run_to_end
    graded = _graded_topic(spark, source, work, files_a_batch)
    run(lambda trigger: run_window_stats(
        spark, graded, f"{work}/window_checkpoint", updates_path=f"{work}/updates", starting="earliest",
        trigger=trigger, graded_source=True, max_files_per_trigger=files_a_batch))
    run(lambda trigger: run_archive(
        spark, graded, f"{work}/archive", f"{work}/archive_checkpoint", starting="earliest",
        trigger=trigger, graded_source=True, max_files_per_trigger=files_a_batch))
    run(lambda trigger: run_anomalies(
        spark, graded_topic_stream(spark, graded, max_files_per_trigger=files_a_batch), baseline, f"{work}/anomaly_topic",
        f"{work}/anomalies", f"{work}/anomaly_checkpoints", trigger=trigger, fmt="json"))
    windows = latest_updates(read_updates(spark, f"{work}/updates"), ("window_start", "latitude", "longitude"))
    return {
        "graded": (decode_graded_messages(read_topic(spark, graded)), "event_time"),
        "archived": (read_table(spark, f"{work}/archive", GRADED_READING), "event_time"),
        "window_rows": (windows, "window_start"),
        "anomaly_messages": (decode_anomaly_messages(read_topic(spark, f"{work}/anomaly_topic")), "event_time"),
        "anomaly_rows": (read_table(spark, f"{work}/anomalies", ANOMALY_ARCHIVE, "json"), "event_time"),
    }


def live_layer_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """What each store of the live layer received per day, after a run over the whole live topic."""
    use_utc(spark)
    stores = run_live_layer(spark, _live_topic(root), anomalies.baseline(spark, root), work_path(spark, "live_layer"))
    return quality.rows_per_day(stores)


LIVE_LAYER_AUDIT_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + classified_cte("baseline") + """,
_windows AS (
  SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS window_start, latitude, longitude
  FROM graded, range(5) r(k) WHERE event_time IS NOT NULL
),
_rows AS (
  SELECT CAST(event_time AS DATE) AS day, 1 AS g, 0 AS w, 0 AS a FROM graded
  UNION ALL SELECT CAST(window_start AS DATE), 0, 1, 0 FROM _windows
  UNION ALL SELECT CAST(event_time AS DATE), 0, 0, 1 FROM anomalies
)
SELECT day, CAST(sum(g) AS BIGINT) AS graded, CAST(sum(g) AS BIGINT) AS archived, CAST(sum(w) AS BIGINT) AS window_rows,
       CAST(sum(a) AS BIGINT) AS anomaly_messages, CAST(sum(a) AS BIGINT) AS anomaly_rows
FROM _rows GROUP BY day"""


def alert_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a city's wind or heat alert level, as the notification topic holds it. The live
    topic arrives range by range; the job is stopped after each and resumes on its checkpoint."""
    use_utc(spark)
    work = work_path(spark, "notifications")
    for _ in _arrivals(spark, root, f"{work}/live"):
        drills.run_to_end(lambda trigger: run_notifications(
            spark, f"{work}/live", f"{work}/notifications", f"{work}/checkpoint", starting="earliest", trigger=trigger))
    return decode_notifications(read_topic(spark, f"{work}/notifications"))


ALERT_NOTIFICATIONS_SQL = "WITH " + GRADED_CTE + """,
_levels AS (
  SELECT msg_offset, msg_time, 'wind' AS measure, country, city, event_time, wind_alert_level AS level, windspeed AS value
  FROM graded WHERE windspeed IS NOT NULL
  UNION ALL
  SELECT msg_offset, msg_time, 'heat', country, city, event_time, heat_alert_level, temperature FROM graded WHERE temperature IS NOT NULL
),
_ordered AS (
  SELECT *, max(event_time) OVER (PARTITION BY country, city, measure ORDER BY msg_time, msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM _levels WHERE country IS NOT NULL AND city IS NOT NULL AND event_time IS NOT NULL
),
_counted AS (
  SELECT *, lag(level, 1, 'level_0') OVER (PARTITION BY country, city, measure ORDER BY msg_time, msg_offset) AS old_level
  FROM _ordered WHERE latest IS NULL OR event_time > latest
)
SELECT msg_offset, measure, country, city, event_time, old_level, level AS new_level, value FROM _counted WHERE level <> old_level"""
