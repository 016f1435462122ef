"""DuckDB SQL fragments shared by the check SQL of the jobs: decoding of the
topics and grading, written once so each job's SQL states only its own step.

Timestamps are naive UTC values in these statements.
"""

# Live records decoded: one row per record, fields NULL unless the value is a JSON object.
DECODED_READINGS_CTE = r"""
_src AS (
  SELECT msg_offset, timezone('UTC', msg_time) AS msg_time, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM weather_messages
),
decoded AS (
  SELECT msg_offset, msg_time,
         j->>'city' AS city, j->>'country' AS country,
         TRY_CAST(j->>'latitude' AS DOUBLE) AS latitude,
         TRY_CAST(j->>'longitude' AS DOUBLE) AS longitude,
         TRY_CAST(j->>'temperature' AS DOUBLE) AS temperature,
         TRY_CAST(j->>'windspeed' AS DOUBLE) AS windspeed,
         TRY_CAST(j->>'winddirection' AS DOUBLE) AS winddirection,
         j->>'time' AS time,
         CASE WHEN regexp_matches(j->>'time', '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?$')
              THEN TRY_CAST(rtrim(replace(j->>'time', 'T', ' '), 'Z') AS TIMESTAMP) END AS event_time
  FROM _src
)"""

GRADED_CTE = DECODED_READINGS_CTE + r""",
graded AS (
  SELECT msg_offset, msg_time, city, country, latitude, longitude, temperature, windspeed, event_time,
         CASE WHEN windspeed < 10 THEN 'level_0' WHEN windspeed <= 20 THEN 'level_1' ELSE 'level_2' END AS wind_alert_level,
         CASE WHEN temperature < 25 THEN 'level_0' WHEN temperature <= 35 THEN 'level_1' ELSE 'level_2' END AS heat_alert_level
  FROM decoded
)"""

DECODED_HISTORY_CTE = r"""
_hsrc AS (
  SELECT msg_offset, timezone('UTC', msg_time) AS msg_time,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM history_messages
),
hist AS (
  SELECT msg_offset, msg_time, j->>'city' AS city, j->>'country' AS country, j->>'date' AS date,
         CASE WHEN regexp_matches(j->>'date', '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(j->>'date' AS DATE) END AS day,
         TRY_CAST(j->>'temp_max' AS DOUBLE) AS temp_max,
         TRY_CAST(j->>'temp_min' AS DOUBLE) AS temp_min,
         TRY_CAST(j->>'wind_max' AS DOUBLE) AS wind_max
  FROM _hsrc
)"""

PROFILE_CTE = DECODED_HISTORY_CTE + r""",
profile AS (
  SELECT country, city, CAST(month(day) AS INTEGER) AS month,
         avg(temp_max) AS avg_temperature, avg(wind_max) AS avg_wind_speed,
         avg(CASE WHEN temp_max >= 25 OR wind_max >= 20 THEN 1.0 ELSE 0.0 END) AS alert_probability
  FROM hist GROUP BY ALL
)"""

# Enriched profile on the profile basis: one row per key, so deviations are NULL and
# every order statistic equals the mean.
ENRICHED_CTE = PROFILE_CTE + r""",
enriched AS (
  SELECT country, city, month, avg_temperature, avg_wind_speed, alert_probability,
         CAST(NULL AS DOUBLE) AS temp_std, CAST(NULL AS DOUBLE) AS wind_std,
         avg_temperature AS temp_min, avg_temperature AS temp_max,
         avg_wind_speed AS wind_min, avg_wind_speed AS wind_max,
         avg_temperature AS temp_median, avg_temperature AS temp_q25, avg_temperature AS temp_q75,
         avg_wind_speed AS wind_median, avg_wind_speed AS wind_q25, avg_wind_speed AS wind_q75
  FROM profile
  WHERE avg_temperature BETWEEN -50 AND 60 AND avg_wind_speed BETWEEN 0 AND 60
    AND country IS NOT NULL AND city IS NOT NULL AND month IS NOT NULL
),
baseline AS (
  SELECT country, city, month, avg_temperature AS temp_mean, avg_wind_speed AS wind_mean,
         wind_std, alert_probability
  FROM enriched
)"""

# Enriched profile on the daily basis: statistics of the daily values of each key.
# Quartiles are exact lower quantiles here; the Spark job's approximate ones agree
# within the stated rank error.
ENRICHED_DAILY_CTE = PROFILE_CTE + r""",
_dstats AS (
  SELECT country, city, CAST(month(day) AS INTEGER) AS month,
         stddev_samp(temp_max) AS temp_std, stddev_samp(wind_max) AS wind_std,
         min(temp_max) AS temp_min, max(temp_max) AS temp_max,
         min(wind_max) AS wind_min, max(wind_max) AS wind_max,
         quantile_disc(temp_max, 0.5) AS temp_median, quantile_disc(temp_max, 0.25) AS temp_q25,
         quantile_disc(temp_max, 0.75) AS temp_q75, quantile_disc(wind_max, 0.5) AS wind_median,
         quantile_disc(wind_max, 0.25) AS wind_q25, quantile_disc(wind_max, 0.75) AS wind_q75
  FROM hist WHERE country IS NOT NULL AND city IS NOT NULL AND day IS NOT NULL
  GROUP BY ALL
),
enriched_daily AS (
  SELECT p.country, p.city, p.month, p.avg_temperature, p.avg_wind_speed, p.alert_probability,
         s.temp_std, s.wind_std, s.temp_min, s.temp_max, s.wind_min, s.wind_max,
         s.temp_median, s.temp_q25, s.temp_q75, s.wind_median, s.wind_q25, s.wind_q75
  FROM profile p JOIN _dstats s USING (country, city, month)
  WHERE p.avg_temperature BETWEEN -50 AND 60 AND p.avg_wind_speed BETWEEN 0 AND 60
),
baseline_daily AS (
  SELECT country, city, month, avg_temperature AS temp_mean, avg_wind_speed AS wind_mean,
         wind_std, alert_probability
  FROM enriched_daily
)"""


def classified_cte(baseline: str) -> str:
    """Graded readings joined to a baseline CTE, with the three rules applied."""
    return r""",
_joined AS (
  SELECT g.*, CAST(month(g.event_time) AS INTEGER) AS month,
         b.temp_mean, b.wind_mean, b.wind_std, b.alert_probability
  FROM graded g LEFT JOIN """ + baseline + r""" b
    ON g.country = b.country AND g.city = b.city AND month(g.event_time) = b.month
),
classified AS (
  SELECT *,
         abs(temperature - temp_mean) > 5 AS temp_anomaly,
         windspeed > wind_mean + 2 * wind_std AS wind_anomaly,
         (wind_alert_level <> 'level_0') AND (alert_probability < 0.2) AS alert_anomaly
  FROM _joined
),
classified2 AS (
  SELECT *, temp_anomaly OR wind_anomaly OR alert_anomaly AS is_anomaly,
         CASE WHEN temp_anomaly THEN 'temperature' WHEN wind_anomaly THEN 'wind'
              WHEN alert_anomaly THEN 'alert' ELSE 'none' END AS anomaly_type
  FROM classified
),
anomalies AS (
  SELECT msg_offset, msg_time, city, country, event_time, anomaly_type AS variable,
         CASE anomaly_type WHEN 'temperature' THEN temperature WHEN 'wind' THEN windspeed END AS observed_value,
         CASE anomaly_type WHEN 'temperature' THEN temp_mean WHEN 'wind' THEN wind_mean
              ELSE alert_probability END AS expected_value
  FROM classified2 WHERE is_anomaly
)"""
