"""Climate monitoring jobs over the daily history topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratocast.operators import climate
from stratocast.plans import inputs
from stratocast.plans.history import dedupe_history_job, repair_history_job
from stratocast.plans.sqlparts import DECODED_HISTORY_CTE
from stratocast.plans.workspace import use_utc

_DAYS_CTE = """,
_days AS (
  SELECT * FROM hist
  QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1
)"""


def fahrenheit_months_job(spark: SparkSession, root: str) -> DataFrame:
    """History months whose daily maxima look like °F, so that their source can be mended."""
    use_utc(spark)
    return climate.fahrenheit_months(inputs.history(spark, root))


FAHRENHEIT_MONTHS_SQL = "WITH " + DECODED_HISTORY_CTE + """,
_m AS (
  SELECT country, city, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         avg(temp_max) AS mean_temp_max
  FROM hist WHERE day IS NOT NULL AND temp_max IS NOT NULL GROUP BY ALL
),
_n AS (
  SELECT m.*, (SELECT avg(o.mean_temp_max) FROM _m o
               WHERE o.country IS NOT DISTINCT FROM m.country AND o.city IS NOT DISTINCT FROM m.city
                 AND abs(o.year * 12 + o.month - m.year * 12 - m.month) = 1) AS neighbour_mean,
         (m.mean_temp_max - 32) / 1.8 AS celsius_mean
  FROM _m m
)
SELECT country, city, year, month, mean_temp_max, neighbour_mean, celsius_mean FROM _n
WHERE mean_temp_max > neighbour_mean
  AND abs(celsius_mean - neighbour_mean) < abs(mean_temp_max - neighbour_mean)"""


def monthly_departures_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each month was above or below the city's usual temperature, with its rank."""
    use_utc(spark)
    return climate.monthly_departures(dedupe_history_job(spark, root))


MONTHLY_DEPARTURES_SQL = "WITH " + DECODED_HISTORY_CTE + _DAYS_CTE + """,
_m AS (
  SELECT country, city, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         count(*) AS days, avg(temp_max) AS avg_temperature
  FROM _days WHERE day IS NOT NULL AND temp_max IS NOT NULL GROUP BY ALL
),
_usual AS (
  SELECT country, city, month(day) AS month, avg(temp_max) AS normal
  FROM _days WHERE day IS NOT NULL AND temp_max IS NOT NULL GROUP BY ALL
)
SELECT m.country, m.city, m.year, m.month, m.days, m.avg_temperature, u.normal,
       m.avg_temperature - u.normal AS departure,
       CAST(rank() OVER (PARTITION BY m.country, m.city, m.month
                         ORDER BY round(m.avg_temperature, 6) DESC) AS INTEGER) AS warm_rank
FROM _m m JOIN _usual u ON m.country IS NOT DISTINCT FROM u.country
  AND m.city IS NOT DISTINCT FROM u.city AND m.month = u.month"""


def alert_spells_job(spark: SparkSession, root: str) -> DataFrame:
    """Spells of consecutive hot or windy days in each city's history."""
    use_utc(spark)
    return climate.alert_spells(dedupe_history_job(spark, root))


ALERT_SPELLS_SQL = "WITH " + DECODED_HISTORY_CTE + _DAYS_CTE + """,
_alerts AS (SELECT * FROM _days WHERE day IS NOT NULL AND (temp_max >= 25 OR wind_max >= 20)),
_starts AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY country, city ORDER BY day) = 1 THEN 0 ELSE 1 END AS starts
  FROM _alerts
),
_spells AS (SELECT *, sum(starts) OVER (PARTITION BY country, city ORDER BY day) AS spell FROM _starts)
SELECT country, city, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       max(temp_max) AS max_temperature, max(wind_max) AS max_wind
FROM _spells GROUP BY country, city, spell"""


def forecast_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of every city's daily maximum temperature for 2026 from its repaired history."""
    use_utc(spark)
    return climate.forecast_year(repair_history_job(spark, root), 2026)
