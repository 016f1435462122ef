"""Anomaly jobs: graded live readings against their city's monthly baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratocast.operators import anomalies, backtest, conform, episodes, feeds, quality
from stratocast.operators.dedupe import earliest_copies
from stratocast.operators.encode import anomaly_messages
from stratocast.operators.profiles import anomaly_baseline
from stratocast.plans import inputs
from stratocast.plans.history import dedupe_history_job, enriched_profile
from stratocast.plans.sqlparts import (
    DECODED_HISTORY_CTE, ENRICHED_CTE, ENRICHED_DAILY_CTE, GRADED_CTE, classified_cte,
)
from stratocast.plans.workspace import materialize, use_utc

CLASSIFIED_COLUMNS = (
    "msg_offset", "city", "country", "event_time", "month", "temperature", "windspeed",
    "wind_alert_level", "temp_mean", "wind_mean", "wind_std", "alert_probability",
    "temp_anomaly", "wind_anomaly", "alert_anomaly", "is_anomaly", "anomaly_type",
)


def baseline(spark: SparkSession, root: str, basis: str = "profile") -> DataFrame:
    """The anomaly baseline of the history under ``root``, computed once into the
    shared checkpoint folder. Spark broadcasts it by its file size."""
    return materialize(anomaly_baseline(enriched_profile(spark, root, basis)), "baseline")


def classified(spark: SparkSession, root: str, basis: str = "profile",
               keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    g = inputs.graded(spark, root, keep=keep)
    return anomalies.classify(anomalies.attach_baseline(g, baseline(spark, root, basis)))


def classify_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every graded reading with its baseline and each rule's outcome, NULL when
    unknown."""
    use_utc(spark)
    return classified(spark, root).select(*CLASSIFIED_COLUMNS)


CLASSIFY_READINGS_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + classified_cte("baseline") + """
SELECT msg_offset, city, country, event_time, month, temperature, windspeed, wind_alert_level,
       temp_mean, wind_mean, wind_std, alert_probability, temp_anomaly, wind_anomaly,
       alert_anomaly, is_anomaly, anomaly_type
FROM classified2"""


def detect_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly report against the profile-basis baseline (no wind anomalies can
    occur, since its wind spread is always NULL)."""
    use_utc(spark)
    return anomalies.anomaly_report(classified(spark, root))


DETECT_ANOMALIES_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + classified_cte("baseline") + """
SELECT msg_offset, city, country, event_time, variable, observed_value, expected_value FROM anomalies"""


def detect_anomalies_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship anomaly report: graded readings against the daily-basis baseline, so
    temperature, wind and alert anomalies all occur."""
    use_utc(spark)
    return anomalies.anomaly_report(classified(spark, root, "daily"))


DETECT_ANOMALIES_DAILY_SQL = ("WITH " + GRADED_CTE + "," + ENRICHED_DAILY_CTE.lstrip()
                              + classified_cte("baseline_daily") + """
SELECT msg_offset, city, country, event_time, variable, observed_value, expected_value FROM anomalies""")


def unmatched_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Graded readings with no baseline row, per (country, city, month)."""
    use_utc(spark)
    return anomalies.unmatched_readings(inputs.graded(spark, root), baseline(spark, root))


UNMATCHED_READINGS_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + """
SELECT g.country, g.city, CAST(month(g.event_time) AS INTEGER) AS month, count(*) AS readings
FROM graded g
WHERE NOT EXISTS (SELECT 1 FROM baseline b WHERE b.country = g.country AND b.city = g.city
                                             AND b.month = month(g.event_time))
GROUP BY ALL"""


def latest_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard feed: the 50 most recently arrived anomalies, newest first."""
    use_utc(spark)
    report = anomalies.anomaly_report(classified(spark, root, keep=("msg_offset", "msg_time")),
                                      keep=("msg_offset", "msg_time"))
    return feeds.latest_by_arrival(report)


LATEST_ANOMALIES_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + classified_cte("baseline") + """
SELECT CAST(row_number() OVER (ORDER BY msg_time DESC, msg_offset DESC) AS INTEGER) AS rank,
       msg_offset, msg_time, city, country, event_time, variable, observed_value, expected_value
FROM anomalies ORDER BY msg_time DESC, msg_offset DESC LIMIT 50"""


def encode_anomaly_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly topic's message bodies, keyed by source offset."""
    use_utc(spark)
    return anomaly_messages(anomalies.anomaly_report(classified(spark, root)))


def anomaly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly counts and rates per city, month and type of the flagship report."""
    use_utc(spark)
    return quality.anomaly_summary(classified(spark, root, "daily"))


ANOMALY_SUMMARY_SQL = ("WITH " + GRADED_CTE + "," + ENRICHED_DAILY_CTE.lstrip()
                       + classified_cte("baseline_daily") + """,
_a AS (SELECT country, city, CAST(month(event_time) AS INTEGER) AS month, variable, count(*) AS anomalies
       FROM anomalies GROUP BY ALL),
_r AS (SELECT country, city, CAST(month(event_time) AS INTEGER) AS month, count(*) AS readings
       FROM graded WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT a.country, a.city, a.month, a.variable, a.anomalies, r.readings,
       a.anomalies / r.readings AS rate
FROM _a a JOIN _r r ON a.country IS NOT DISTINCT FROM r.country AND a.city IS NOT DISTINCT FROM r.city
                   AND a.month IS NOT DISTINCT FROM r.month""")


def live_vs_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Each city's live readings in a calendar month next to its monthly baseline."""
    use_utc(spark)
    return quality.live_vs_baseline(inputs.graded(spark, root), baseline(spark, root))


LIVE_VS_BASELINE_SQL = "WITH " + GRADED_CTE + "," + ENRICHED_CTE.lstrip() + """,
_live AS (
  SELECT country, city, CAST(month(event_time) AS INTEGER) AS month, count(*) AS readings,
         avg(temperature) AS live_avg_temperature, avg(windspeed) AS live_avg_windspeed,
         avg(CASE WHEN wind_alert_level <> 'level_0' THEN 1.0 ELSE 0.0 END) AS live_alert_share
  FROM graded WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT l.*, b.temp_mean, b.wind_mean, b.alert_probability,
       l.live_avg_temperature - b.temp_mean AS temp_gap
FROM _live l LEFT JOIN baseline b ON l.country = b.country AND l.city = b.city AND l.month = b.month"""


def anomaly_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies that last, each once: runs of a city's readings, resent polls removed, that
    report the same variable against the daily-basis baseline."""
    use_utc(spark)
    graded = inputs.graded(spark, root, keep=("msg_offset", "msg_time"))
    readings = earliest_copies(graded, ("country", "city", "latitude", "longitude", "event_time"))
    series = episodes.reported_variables(readings, baseline(spark, root, "daily"))
    cut = materialize(episodes.cut_series(series), "series")
    return episodes.join_runs(materialize(episodes.runs(cut), "runs"))


ANOMALY_EPISODES_SQL = ("WITH " + GRADED_CTE + "," + ENRICHED_DAILY_CTE.lstrip() + classified_cte("baseline_daily") + """,
_readings AS (
  SELECT * FROM graded
  QUALIFY row_number() OVER (PARTITION BY country, city, latitude, longitude, event_time ORDER BY msg_time, msg_offset) = 1
),
_series AS (
  SELECT r.country, r.city, r.event_time, r.msg_time, r.msg_offset, a.variable, abs(a.observed_value - a.expected_value) AS gap
  FROM _readings r LEFT JOIN anomalies a USING (msg_offset)
  WHERE r.country IS NOT NULL AND r.city IS NOT NULL AND r.event_time IS NOT NULL
),
_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY event_time, msg_time, msg_offset)
            - row_number() OVER (PARTITION BY country, city, variable ORDER BY event_time, msg_time, msg_offset) AS run
  FROM _series
)
SELECT arg_min(msg_offset, (event_time, msg_time, msg_offset)) AS first_offset, country, city, variable,
       min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings, max(gap) AS largest_gap
FROM _numbered WHERE variable IS NOT NULL GROUP BY country, city, variable, run""")


def conform_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Graded live readings with the history's spelling of their place names."""
    use_utc(spark)
    return conform.conform_names(inputs.graded(spark, root), baseline(spark, root)).select(
        "msg_offset", "raw_country", "raw_city", "country", "city", "match", "event_time", "temperature", "windspeed",
        "wind_alert_level", "heat_alert_level")


def backtest_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Days of each past year that the anomaly rules would have reported, judged by the years before."""
    use_utc(spark)
    return backtest.backtest_rules(dedupe_history_job(spark, root))


BACKTEST_RULES_SQL = "WITH " + DECODED_HISTORY_CTE + """,
_days AS (
  SELECT country, city, year(day) AS year, month(day) AS month, temp_max, wind_max FROM (
    SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1)
  WHERE country IS NOT NULL AND city IS NOT NULL AND day IS NOT NULL
),
_base AS (
  SELECT y.country, y.city, y.month, y.year, avg(d.temp_max) AS temp_mean, avg(d.wind_max) AS wind_mean, stddev_samp(d.wind_max) AS wind_std,
         avg(CASE WHEN d.temp_max >= 25 OR d.wind_max >= 20 THEN 1.0 ELSE 0.0 END) AS alert_probability
  FROM (SELECT DISTINCT country, city, month, year FROM _days) y
  JOIN _days d ON d.country = y.country AND d.city = y.city AND d.month = y.month AND d.year < y.year
  GROUP BY ALL HAVING avg(d.temp_max) BETWEEN -50 AND 60 AND avg(d.wind_max) BETWEEN 0 AND 60
),
_judged AS (
  SELECT d.*, round(abs(temp_max - temp_mean), 6) > 5 AS t, round(wind_max, 6) > round(wind_mean + 2 * wind_std, 6) AS w,
         (wind_max IS NULL OR wind_max >= 10) AND round(alert_probability, 6) < 0.2 AS a
  FROM _days d JOIN _base b USING (country, city, month, year)
)
SELECT country, city, CAST(year AS INTEGER) AS year, count(*) AS days, count(*) FILTER (WHERE t) AS temperature,
       count(*) FILTER (WHERE w AND t IS NOT TRUE) AS wind, count(*) FILTER (WHERE a AND t IS NOT TRUE AND w IS NOT TRUE) AS alert
FROM _judged GROUP BY ALL"""
