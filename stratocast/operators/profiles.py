"""Monthly climate profiles: the seasonal profile, its coverage and plausibility checks,
the enriched profile and the anomaly baseline derived from it.

Every aggregate here is keyed by (country, city, month) and is algebraic or a
mergeable sketch (means, counts, standard deviations, min/max, approximate
percentiles), so Spark combines map-side before the shuffle and a city holding a
large share of the history never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.config import QUANTILE_ACCURACY, REQUIRED_MONTHS, DailyAlert, Plausibility
from stratocast.functions.alerts import daily_alert
from stratocast.functions.timeparse import calendar_month
from stratocast.schemas import ENRICHED_PROFILE, SEASONAL_PROFILE

PROFILE_KEYS = ("country", "city", "month")
PROFILE_COLUMNS = tuple(f.name for f in SEASONAL_PROFILE.fields)
ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_PROFILE.fields)


def _profile_aggregates(rule: DailyAlert) -> list[Column]:
    return [
        F.avg("temp_max").alias("avg_temperature"),
        F.avg("wind_max").alias("avg_wind_speed"),
        F.avg(daily_alert("temp_max", "wind_max", rule).cast("double")).alias("alert_probability"),
    ]


def _spread_aggregates(temp: str, wind: str, accuracy: int) -> list[Column]:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    return [
        F.stddev_samp(temp).alias("temp_std"),
        F.stddev_samp(wind).alias("wind_std"),
        F.min(temp).alias("temp_min"),
        F.max(temp).alias("temp_max"),
        F.min(wind).alias("wind_min"),
        F.max(wind).alias("wind_max"),
        F.percentile_approx(temp, probs, accuracy).alias("_temp_q"),
        F.percentile_approx(wind, probs, accuracy).alias("_wind_q"),
    ]


def dispersion(df: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Per group: sample standard deviation (NULL below two values), minimum and
    maximum of each measure, as ``<measure>_std``, ``<measure>_min``, ``<measure>_max``."""
    aggs = []
    for m in measures:
        aggs += [F.stddev_samp(m).alias(f"{m}_std"), F.min(m).alias(f"{m}_min"),
                 F.max(m).alias(f"{m}_max")]
    return df.groupBy(*keys).agg(*aggs)


def quartiles(df: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...],
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: approximate 0.25, 0.5 and 0.75 quantiles of each measure, as
    ``<measure>_q25``, ``<measure>_median``, ``<measure>_q75``. Each is one of the
    group's values, with relative rank error at most 1/accuracy. One sketch per
    measure gives all three quantiles, and sketches merge map-side."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    sketches = df.groupBy(*keys).agg(
        *[F.percentile_approx(m, probs, accuracy).alias(f"_{m}_q") for m in measures])
    out = [F.col(k) for k in keys]
    for m in measures:
        q = F.col(f"_{m}_q")
        out += [q[0].alias(f"{m}_q25"), q[1].alias(f"{m}_median"), q[2].alias(f"{m}_q75")]
    return sketches.select(*out)


def _unpack_quartiles(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("_temp_q", "_wind_q")],
        F.col("_temp_q")[1].alias("temp_median"), F.col("_temp_q")[0].alias("temp_q25"),
        F.col("_temp_q")[2].alias("temp_q75"), F.col("_wind_q")[1].alias("wind_median"),
        F.col("_wind_q")[0].alias("wind_q25"), F.col("_wind_q")[2].alias("wind_q75"),
    )


def with_month(history: DataFrame, day: str = "day") -> DataFrame:
    return history.withColumn("month", calendar_month(day))


def seasonal_profile(history: DataFrame, rule: DailyAlert = DailyAlert()) -> DataFrame:
    """Per (country, city, calendar month), pooling all years: mean daily maximum
    temperature, mean daily maximum wind and the share of alert days.

    NULL measures are skipped by their own mean but the day still counts in the alert
    probability's denominator. NULL keys (an unusable date gives a NULL month) form
    their own groups. Names are compared exactly.
    """
    return (with_month(history)
            .groupBy(*PROFILE_KEYS)
            .agg(*_profile_aggregates(rule))
            .select(*PROFILE_COLUMNS))


def incomplete_cities(profile: DataFrame, required: int = REQUIRED_MONTHS) -> DataFrame:
    """Cities whose profile covers fewer than ``required`` months (non-NULL month rows),
    with the count as nb_months."""
    return (profile.groupBy("country", "city")
            .agg(F.count("month").alias("nb_months"))
            .filter(F.col("nb_months") < required))


def plausible(bounds: Plausibility = Plausibility()) -> Column:
    """True when both monthly means lie in their inclusive ranges; NULL means are not
    plausible."""
    ok = (F.col("avg_temperature").between(bounds.temp_low, bounds.temp_high)
          & F.col("avg_wind_speed").between(bounds.wind_low, bounds.wind_high))
    return F.coalesce(ok, F.lit(False))


def plausible_profiles(profile: DataFrame, bounds: Plausibility = Plausibility()) -> DataFrame:
    return profile.filter(plausible(bounds))


def implausible_profiles(profile: DataFrame, bounds: Plausibility = Plausibility()) -> DataFrame:
    """The profile rows the enrichment drops: a mean out of range or missing."""
    return profile.filter(~plausible(bounds))


def _keys_present() -> Column:
    return F.col("country").isNotNull() & F.col("city").isNotNull() & F.col("month").isNotNull()


def enrich_profile(profile: DataFrame, bounds: Plausibility = Plausibility(),
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Enrich plausible profile rows with dispersion and quartiles of the profile
    rows themselves, regrouped by their own key.

    Each key holds one profile row, so the sample deviations are NULL and min, max
    and quartiles equal the mean: the wind rule of the anomaly job can then never
    fire. ``enrich_profile_daily`` computes the statistics from the daily values
    instead. Rows with a NULL key are dropped. One aggregate takes the profile's columns
    and the statistics, so the profile is computed once.
    """
    means = ("avg_temperature", "avg_wind_speed", "alert_probability")
    kept = plausible_profiles(profile, bounds).filter(_keys_present())
    stats = kept.groupBy(*PROFILE_KEYS).agg(
        F.max(F.struct(*means)).alias("_profile"),
        *_spread_aggregates("avg_temperature", "avg_wind_speed", accuracy))
    return _unpack_quartiles(stats.select("*", "_profile.*")).select(*ENRICHED_COLUMNS)


def enrich_profile_daily(history: DataFrame, rule: DailyAlert = DailyAlert(),
                         bounds: Plausibility = Plausibility(),
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Plausible monthly profiles enriched with the dispersion and quartiles of the
    daily values behind them (temp_* over daily temp_max, wind_* over daily wind_max).

    One aggregate computes the profile means and the statistics together, so the
    history is scanned and shuffled once. Sample deviations are NULL below two
    values; quartiles are approximate with relative rank error 1/accuracy.
    """
    daily = with_month(history).select(
        *PROFILE_KEYS,
        F.col("temp_max").alias("_t"), F.col("wind_max").alias("_w"),
        daily_alert("temp_max", "wind_max", rule).cast("double").alias("_a"),
    )
    agg = daily.filter(_keys_present()).groupBy(*PROFILE_KEYS).agg(
        F.avg("_t").alias("avg_temperature"),
        F.avg("_w").alias("avg_wind_speed"),
        F.avg("_a").alias("alert_probability"),
        *_spread_aggregates("_t", "_w", accuracy),
    )
    return _unpack_quartiles(agg.filter(plausible(bounds))).select(*ENRICHED_COLUMNS)


def anomaly_baseline(enriched: DataFrame) -> DataFrame:
    """The columns the anomaly job joins on: the key, expected temperature and wind,
    wind spread and alert probability."""
    return enriched.select(
        *PROFILE_KEYS,
        F.col("avg_temperature").alias("temp_mean"),
        F.col("avg_wind_speed").alias("wind_mean"),
        "wind_std", "alert_probability",
    )
