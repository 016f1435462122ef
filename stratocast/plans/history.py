"""Jobs over the daily history topic: decoding, landing, quality, profiles,
enrichment, baseline and climate records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators import profiles, quality
from stratocast.operators.dedupe import earliest_copies
from stratocast.operators.encode import records_message
from stratocast.operators.profile_state import profile_rows
from stratocast.operators.records import climate_records
from stratocast.operators.repair import convert_fahrenheit
from stratocast.plans import inputs, stages
from stratocast.plans.sqlparts import (
    DECODED_HISTORY_CTE, ENRICHED_CTE, ENRICHED_DAILY_CTE, PROFILE_CTE,
)
from stratocast.plans.workspace import materialize, use_utc, work_path
from stratocast.schemas import CLEAN_HISTORY, DECODED_HISTORY, ENRICHED_PROFILE, HISTORY_TABLE, PROFILE_STATE
from stratocast.sinks.tables import replace_table
from stratocast.sinks.topics import publish
from stratocast.sources.tables import read_named_table
from stratocast.sources.topics import read_topic

HISTORY_COLUMNS = tuple(f.name for f in DECODED_HISTORY.fields)


def decode_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every history record as a typed city-day row, repeated loads kept."""
    use_utc(spark)
    return inputs.history(spark, root)


DECODE_HISTORY_SQL = "WITH " + DECODED_HISTORY_CTE + """
SELECT msg_offset, city, country, date, day, temp_max, temp_min, wind_max FROM hist"""


def land_history_job(spark: SparkSession, root: str) -> DataFrame:
    """History load: read the whole history topic once, append its rows to a table
    partitioned by country and city, and return the table read back by its root."""
    use_utc(spark)
    table = work_path(spark, "history")
    stages.run_history_load(spark, f"{root}/history_messages.parquet", table)
    return read_named_table(spark, table, HISTORY_TABLE).select(*stages.HISTORY_COLUMNS)


def history_load_twice_job(spark: SparkSession, root: str) -> DataFrame:
    """The history load run twice into the same table: the load keeps no offsets and
    appends, so every record is stored twice. Returns the table read back."""
    use_utc(spark)
    table = work_path(spark, "history_twice")
    for _ in range(2):
        stages.run_history_load(spark, f"{root}/history_messages.parquet", table)
    return read_named_table(spark, table, HISTORY_TABLE).select(*stages.HISTORY_COLUMNS)


HISTORY_LOAD_TWICE_SQL = "WITH " + DECODED_HISTORY_CTE + """
SELECT city, country, date, temp_max, temp_min, wind_max FROM hist
UNION ALL
SELECT city, country, date, temp_max, temp_min, wind_max FROM hist"""


def _landed(spark: SparkSession, root: str, work: str) -> str:
    table = f"{work}/history"
    stages.run_history_load(spark, f"{root}/history_messages.parquet", table)
    return table


LAND_HISTORY_SQL = "WITH " + DECODED_HISTORY_CTE + """
SELECT city, country, date, temp_max, temp_min, wind_max FROM hist"""


def dedupe_history_job(spark: SparkSession, root: str) -> DataFrame:
    """History with repeated loads removed: the earliest record per (country, city, date)."""
    use_utc(spark)
    h = inputs.history(spark, root, keep=("msg_offset", "msg_time"))
    return earliest_copies(h, ("country", "city", "date")).select(*HISTORY_COLUMNS)


DEDUPE_HISTORY_SQL = "WITH " + DECODED_HISTORY_CTE + """
SELECT msg_offset, city, country, date, day, temp_max, temp_min, wind_max FROM hist
QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1"""


def history_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-city validation of the daily history."""
    use_utc(spark)
    return quality.history_quality(inputs.history(spark, root))


HISTORY_QUALITY_SQL = "WITH " + DECODED_HISTORY_CTE + """,
_tuples AS (
  SELECT country, city, count(*) AS n FROM (
    SELECT DISTINCT country, city, date, temp_max, temp_min, wind_max FROM hist) GROUP BY ALL
)
SELECT h.country, h.city, count(*) AS row_count, count(DISTINCT day) AS distinct_days,
       count(*) - any_value(t.n) AS repeated_rows,
       count(*) FILTER (WHERE day IS NULL) AS bad_dates,
       count(*) FILTER (WHERE temp_max IS NULL) AS null_temp_max,
       count(*) FILTER (WHERE temp_min IS NULL) AS null_temp_min,
       count(*) FILTER (WHERE wind_max IS NULL) AS null_wind_max,
       min(day) AS first_day, max(day) AS last_day,
       coalesce(datediff('day', min(day), max(day)) + 1 - count(DISTINCT day), 0) AS missing_days
FROM hist h JOIN _tuples t ON h.country IS NOT DISTINCT FROM t.country AND h.city IS NOT DISTINCT FROM t.city
GROUP BY h.country, h.city"""


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.seasonal_profile(inputs.history(spark, root))


def seasonal_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile job: land the history topic, build the monthly profile from the landed
    table, replace the whole profile table and return it read back."""
    use_utc(spark)
    work = work_path(spark, "seasonal_profile")
    stages.run_profile(spark, _landed(spark, root, work), f"{work}/profile")
    return stages.read_profile(spark, f"{work}/profile")


SEASONAL_PROFILE_SQL = "WITH " + PROFILE_CTE + """
SELECT * FROM profile"""


def seasonal_profile_deduped_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly climate profile over the history with repeated loads removed."""
    use_utc(spark)
    h = inputs.history(spark, root, keep=("msg_offset", "msg_time"))
    return profiles.seasonal_profile(earliest_copies(h, ("country", "city", "date")))


SEASONAL_PROFILE_DEDUPED_SQL = "WITH " + DECODED_HISTORY_CTE + """,
_dedup AS (
  SELECT * FROM hist
  QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1
)
SELECT country, city, CAST(month(day) AS INTEGER) AS month,
       avg(temp_max) AS avg_temperature, avg(wind_max) AS avg_wind_speed,
       avg(CASE WHEN temp_max >= 25 OR wind_max >= 20 THEN 1.0 ELSE 0.0 END) AS alert_probability
FROM _dedup GROUP BY ALL"""


def incomplete_cities_job(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose monthly profile covers fewer than twelve months."""
    use_utc(spark)
    return profiles.incomplete_cities(_profile(spark, root))


INCOMPLETE_CITIES_SQL = "WITH " + PROFILE_CTE + """
SELECT country, city, count(month) AS nb_months FROM profile GROUP BY ALL HAVING count(month) < 12"""


def implausible_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows the enrichment drops because a mean is missing or out of range."""
    use_utc(spark)
    return profiles.implausible_profiles(_profile(spark, root))


IMPLAUSIBLE_PROFILES_SQL = "WITH " + PROFILE_CTE + """
SELECT * FROM profile
WHERE NOT coalesce(avg_temperature BETWEEN -50 AND 60 AND avg_wind_speed BETWEEN 0 AND 60, false)"""


def enriched_profile(spark: SparkSession, root: str, basis: str = "profile") -> DataFrame:
    """The enriched profile of the history under ``root`` on the chosen basis."""
    if basis == "profile":
        return profiles.enrich_profile(_profile(spark, root))
    if basis == "daily":
        return profiles.enrich_profile_daily(inputs.history(spark, root))
    raise ValueError("basis must be 'profile' or 'daily'")


def write_enriched(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Replace the whole enriched table at ``path`` and return it read back."""
    replace_table(enriched, path)
    return read_named_table(spark, path, ENRICHED_PROFILE).select(*profiles.ENRICHED_COLUMNS)


def _enrichment(spark: SparkSession, root: str, basis: str) -> DataFrame:
    work = work_path(spark, f"enrichment_{basis}")
    history_table = _landed(spark, root, work)
    stages.run_profile(spark, history_table, f"{work}/profile")
    stages.run_enrichment(spark, f"{work}/profile", f"{work}/enriched", f"{work}/incomplete",
                             basis=basis, history_table=history_table)
    return stages.read_enriched(spark, f"{work}/enriched")


def enrich_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment job on the profile rows themselves, run after the load and profile
    stages: reports incomplete cities, drops implausible profiles, replaces the
    enriched table and returns it."""
    use_utc(spark)
    return _enrichment(spark, root, "profile")


ENRICH_PROFILE_SQL = "WITH " + ENRICHED_CTE + """
SELECT * FROM enriched"""


def enrich_profile_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment with the dispersion and quartiles of the daily values, so the wind
    rule of the anomaly job can fire; replaces the enriched table and returns it."""
    use_utc(spark)
    return _enrichment(spark, root, "daily")


ENRICH_PROFILE_DAILY_SQL = "WITH " + ENRICHED_DAILY_CTE + """
SELECT * FROM enriched_daily"""


def anomaly_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """The baseline the anomaly job joins to (profile-basis enrichment)."""
    use_utc(spark)
    return profiles.anomaly_baseline(enriched_profile(spark, root, "profile"))


ANOMALY_BASELINE_SQL = "WITH " + ENRICHED_CTE + """
SELECT * FROM baseline"""


def climate_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Hottest day, coldest day and strongest wind of the whole history, one row, which is
    also published as one message to a records topic."""
    use_utc(spark)
    records = materialize(climate_records(inputs.history(spark, root)), "records")
    publish(records_message(records), work_path(spark, "records_topic"))
    return records


def _records_sql(by: str) -> str:
    part = f"PARTITION BY {by} " if by else ""
    def pick(measure: str, direction: str, alias: str) -> str:
        return f"""
_{alias} AS (
  SELECT {by + ', ' if by else ''}day AS date, {measure} AS value, country AS co, city AS ci FROM hist
  WHERE {measure} IS NOT NULL
  QUALIFY row_number() OVER ({part}ORDER BY {measure} {direction}, day NULLS LAST,
                             country NULLS LAST, city NULLS LAST) = 1
)"""
    return ",".join([pick("temp_max", "DESC", "hot"), pick("temp_min", "ASC", "cold"),
                     pick("wind_max", "DESC", "wind")])


CLIMATE_RECORDS_SQL = "WITH " + DECODED_HISTORY_CTE + "," + _records_sql("") + """
SELECT h.ci AS city, h.co AS country,
       {'date': h.date, 'value': h.value} AS hottest_day,
       {'date': c.date, 'value': c.value} AS coldest_day,
       {'date': w.date, 'value': w.value} AS strongest_wind
FROM (SELECT count(*) AS n FROM hist) t
LEFT JOIN _hot h ON true LEFT JOIN _cold c ON true LEFT JOIN _wind w ON true
WHERE t.n > 0"""


def city_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Hottest day, coldest day and strongest wind of each city's history."""
    use_utc(spark)
    return climate_records(inputs.history(spark, root), by=("country", "city"))


CITY_RECORDS_SQL = "WITH " + DECODED_HISTORY_CTE + "," + _records_sql("country, city") + """,
_cities AS (SELECT DISTINCT country, city FROM hist)
SELECT k.country, k.city,
       CASE WHEN h.value IS NOT NULL THEN {'date': h.date, 'value': h.value} END AS hottest_day,
       CASE WHEN c.value IS NOT NULL THEN {'date': c.date, 'value': c.value} END AS coldest_day,
       CASE WHEN w.value IS NOT NULL THEN {'date': w.date, 'value': w.value} END AS strongest_wind
FROM _cities k
LEFT JOIN _hot h ON k.country IS NOT DISTINCT FROM h.country AND k.city IS NOT DISTINCT FROM h.city
LEFT JOIN _cold c ON k.country IS NOT DISTINCT FROM c.country AND k.city IS NOT DISTINCT FROM c.city
LEFT JOIN _wind w ON k.country IS NOT DISTINCT FROM w.country AND k.city IS NOT DISTINCT FROM w.city"""


def publish_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Records job: land the history, publish the climate records row as one JSON
    message to the records topic, and return the topic's messages."""
    use_utc(spark)
    work = work_path(spark, "records")
    stages.run_records(spark, _landed(spark, root, work), f"{work}/records_topic")
    return read_topic(spark, f"{work}/records_topic").select("value")


def update_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """The enriched profile kept up to date load by load: the rows that each day's load of the history
    topic changed, as they stood after it."""
    use_utc(spark)
    records = inputs.history_records(spark, root)
    work, previous, changed = work_path(spark, "profile_updates"), None, []
    days = [r.day for r in records.select(F.to_date("msg_time").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        load = records.where((F.col("msg_time") >= F.lit(day)) & (F.col("msg_time") < F.date_add(F.lit(day), 1)))
        state = f"{work}/state/{day}"
        changed.append(stages.run_profile_update(spark, load, state, previous, f"{work}/enriched").select(F.lit(day).alias("load_day"), "*"))
        previous = state
    if not changed:
        return profile_rows(spark.createDataFrame([], PROFILE_STATE)).select(F.lit(None).cast("date").alias("load_day"), "*")
    return reduce(DataFrame.union, changed)


UPDATE_PROFILE_SQL = "WITH " + DECODED_HISTORY_CTE + """,
_known AS (
  SELECT *, CAST(msg_time AS DATE) AS load_day, CAST(month(day) AS INTEGER) AS month FROM hist
  WHERE country IS NOT NULL AND city IS NOT NULL AND day IS NOT NULL
),
_changed AS (SELECT DISTINCT load_day, country, city, month FROM _known),
_rows AS (
  SELECT c.load_day, c.country, c.city, c.month, count(*) AS days, avg(k.temp_max) AS avg_temperature, avg(k.wind_max) AS avg_wind_speed,
         avg(CASE WHEN k.temp_max >= 25 OR k.wind_max >= 20 THEN 1.0 ELSE 0.0 END) AS alert_probability,
         stddev_samp(k.temp_max) AS temp_std, stddev_samp(k.wind_max) AS wind_std, min(k.temp_max) AS temp_min, max(k.temp_max) AS temp_max,
         min(k.wind_max) AS wind_min, max(k.wind_max) AS wind_max, quantile_disc(k.temp_max, 0.5) AS temp_median,
         quantile_disc(k.temp_max, 0.25) AS temp_q25, quantile_disc(k.temp_max, 0.75) AS temp_q75,
         quantile_disc(k.wind_max, 0.5) AS wind_median, quantile_disc(k.wind_max, 0.25) AS wind_q25,
         quantile_disc(k.wind_max, 0.75) AS wind_q75
  FROM _changed c JOIN _known k ON k.country = c.country AND k.city = c.city AND k.month = c.month AND k.load_day <= c.load_day
  GROUP BY ALL
)
SELECT *, coalesce(avg_temperature BETWEEN -50 AND 60 AND avg_wind_speed BETWEEN 0 AND 60, false) AS plausible FROM _rows"""


def repair_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily history rebuilt as one clean table: repeated loads removed, °F months converted, and
    rows with unusable dates set aside in a table of their own."""
    use_utc(spark)
    work = work_path(spark, "clean_history")
    days = materialize(dedupe_history_job(spark, root), "days")
    days.where("day is null").write.parquet(f"{work}/quarantine")
    clean = convert_fahrenheit(days.where("day is not null"), inputs.history(spark, root))
    columns = [f.name for f in CLEAN_HISTORY.fields]
    replace_table(clean.select(*columns), f"{work}/history")
    return read_named_table(spark, f"{work}/history", CLEAN_HISTORY).select(*columns)


REPAIR_HISTORY_SQL = "WITH " + DECODED_HISTORY_CTE + """,
_m AS (
  SELECT country, city, year(day) * 12 + month(day) AS month, avg(temp_max) AS mean
  FROM hist WHERE day IS NOT NULL AND temp_max IS NOT NULL GROUP BY ALL
),
_n AS (
  SELECT m.*, (SELECT avg(o.mean) FROM _m o WHERE o.country IS NOT DISTINCT FROM m.country
                 AND o.city IS NOT DISTINCT FROM m.city AND abs(o.month - m.month) = 1) AS near
  FROM _m m
),
_wrong AS (SELECT * FROM _n WHERE mean > near AND abs((mean - 32) / 1.8 - near) < abs(mean - near)),
_days AS (SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY country, city, date ORDER BY msg_time, msg_offset) = 1)
SELECT d.msg_offset, d.country, d.city, d.day, CASE WHEN w.month IS NULL THEN d.temp_max ELSE (d.temp_max - 32) / 1.8 END AS temp_max,
       CASE WHEN w.month IS NULL THEN d.temp_min ELSE (d.temp_min - 32) / 1.8 END AS temp_min, d.wind_max, w.month IS NOT NULL AS converted
FROM _days d LEFT JOIN _wrong w ON d.country IS NOT DISTINCT FROM w.country AND d.city IS NOT DISTINCT FROM w.city
  AND year(d.day) * 12 + month(d.day) = w.month
WHERE d.day IS NOT NULL"""
