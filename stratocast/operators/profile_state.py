"""The daily-basis monthly profile as a state that takes new loads without the old ones.

Per (country, city, month) the state holds counts, means, squared deviations, extremes and
quantile sketches, all of which merge. A load is reduced to a state of its own and merged in, so
the cost of a load depends on its records and the number of cities, not on the history before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.config import DailyAlert, Plausibility
from stratocast.functions.alerts import daily_alert
from stratocast.operators.profiles import PROFILE_KEYS, plausible, with_month
from stratocast.schemas import ENRICHED_PROFILE, PROFILE_STATE

# Values that a sketch holds before it starts to thin them out; the rank error of its
# quantiles is then at most one in 10,000.
SKETCH_SIZE = 65535
MEASURES = {"temp": "temp_max", "wind": "wind_max"}


def load_state(history: DataFrame, rule: DailyAlert = DailyAlert()) -> DataFrame:
    """The state of decoded ``history`` rows alone. Repeats count; rows without a country, city
    or usable date are left out."""
    known = with_month(history).dropna(subset=list(PROFILE_KEYS))
    aggregates = [F.count("*").alias("days"), F.sum(daily_alert("temp_max", "wind_max", rule)).cast("long").alias("alerts")]
    for name, measure in MEASURES.items():
        aggregates += [F.count(measure).alias(f"{name}_n"), F.avg(measure).alias(f"{name}_mean"),
                       (F.var_pop(measure) * F.count(measure)).alias(f"{name}_squares"),
                       F.min(measure).alias(f"{name}_min"), F.max(measure).alias(f"{name}_max"),
                       F.kll_sketch_agg_double(measure, F.lit(SKETCH_SIZE)).alias(f"{name}_sketch")]
    return known.groupBy(*PROFILE_KEYS).agg(*aggregates).select(*[f.name for f in PROFILE_STATE.fields])


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """The state of both inputs together, with ``changed`` for the groups that ``new`` has."""
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    either = lambda c, both: F.when(a(c).isNull(), b(c)).when(b(c).isNull(), a(c)).otherwise(both).alias(c)
    columns = [F.coalesce(a(k), b(k)).alias(k) for k in PROFILE_KEYS] + [either(c, a(c) + b(c)) for c in ("days", "alerts")]
    for name in MEASURES:
        n, mean, squares = f"{name}_n", f"{name}_mean", f"{name}_squares"
        total, apart = a(n) + b(n), b(mean) - a(mean)
        columns += [either(n, total), either(mean, a(mean) + apart * b(n) / total),
                    either(squares, a(squares) + b(squares) + apart * apart * a(n) * b(n) / total),
                    F.least(a(f"{name}_min"), b(f"{name}_min")).alias(f"{name}_min"),
                    F.greatest(a(f"{name}_max"), b(f"{name}_max")).alias(f"{name}_max"),
                    either(f"{name}_sketch", F.kll_sketch_merge_double(a(f"{name}_sketch"), b(f"{name}_sketch")))]
    keys = [a(k) == b(k) for k in PROFILE_KEYS]
    joined = old.alias("a").join(new.alias("b"), keys[0] & keys[1] & keys[2], "full")
    return joined.select(*columns, b("days").isNotNull().alias("changed"))


def _quantile(name: str, p: float) -> Column:
    return F.when(F.col(f"{name}_n") > 0, F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(p)))


def profile_rows(state: DataFrame, bounds: Plausibility = Plausibility()) -> DataFrame:
    """The enriched profile of a state, with ``days`` and whether the row is ``plausible``. The columns
    mean what those of ``enrich_profile_daily`` do."""
    stats = {"avg_temperature": F.col("temp_mean"), "avg_wind_speed": F.col("wind_mean"),
             "alert_probability": F.col("alerts") / F.col("days")}
    for name in MEASURES:
        n = F.col(f"{name}_n")
        stats |= {f"{name}_std": F.when(n > 1, F.sqrt(F.col(f"{name}_squares") / (n - 1))),
                  f"{name}_median": _quantile(name, 0.5), f"{name}_q25": _quantile(name, 0.25), f"{name}_q75": _quantile(name, 0.75)}
    rows = state.withColumns(stats)
    return rows.select(*PROFILE_KEYS, "days", *[f.name for f in ENRICHED_PROFILE.fields[3:]], plausible(bounds).alias("plausible"))
