"""Climate monitoring over the daily history: months recorded in the wrong unit, departures
from the usual temperature, and spells of alert days.

The history is first reduced to a row per city and month, or city and day. What is left of
one city is bounded by the calendar, so window functions by city never meet a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.config import DailyAlert
from stratocast.functions.alerts import daily_alert

CITY = ("country", "city")


def _by_month(days: DataFrame, *measures) -> DataFrame:
    return (days.where(F.col("day").isNotNull() & F.col("temp_max").isNotNull())
            .groupBy(*CITY, F.year("day").alias("year"), F.month("day").alias("month")).agg(*measures))


def fahrenheit_months(history: DataFrame) -> DataFrame:
    """Months whose mean daily maximum fits the months before and after better when read as
    °F. Either neighbour will do; a month without one cannot be judged and gives no row."""
    months = (_by_month(history, F.avg("temp_max").alias("mean_temp_max"))
              .withColumn("_n", F.col("year") * 12 + F.col("month")))
    order = Window.partitionBy(*CITY).orderBy("_n")
    before = F.when(F.lag("_n").over(order) == F.col("_n") - 1, F.lag("mean_temp_max").over(order))
    after = F.when(F.lead("_n").over(order) == F.col("_n") + 1, F.lead("mean_temp_max").over(order))
    judged = (months.withColumns({"_before": before, "_after": after})
              .withColumn("neighbour_mean", (F.coalesce("_before", "_after") + F.coalesce("_after", "_before")) / 2)
              .withColumn("celsius_mean", (F.col("mean_temp_max") - 32) / 1.8))
    above = F.col("mean_temp_max") - F.col("neighbour_mean")
    return (judged.where((above > 0) & (F.abs(F.col("celsius_mean") - F.col("neighbour_mean")) < above))
            .select(*CITY, "year", "month", "mean_temp_max", "neighbour_mean", "celsius_mean"))


def monthly_departures(days: DataFrame) -> DataFrame:
    """Each month's mean daily maximum against the city's mean for that calendar month over
    all years, and its rank among those years (1 is the warmest; means equal to six decimals
    tie). ``days`` holds one row per city and day."""
    months = _by_month(days, F.count("*").alias("days"), F.sum("temp_max").alias("_sum"))
    years = Window.partitionBy(*CITY, "month")
    return (months.withColumn("avg_temperature", F.col("_sum") / F.col("days"))
            .withColumn("normal", F.sum("_sum").over(years) / F.sum("days").over(years))
            .select(*CITY, "year", "month", "days", "avg_temperature", "normal",
                    (F.col("avg_temperature") - F.col("normal")).alias("departure"),
                    F.rank().over(years.orderBy(F.round("avg_temperature", 6).desc())).alias("warm_rank")))


def alert_spells(days: DataFrame, rule: DailyAlert = DailyAlert()) -> DataFrame:
    """Longest runs of consecutive calendar days that are all alert days of one city, with
    their peaks. A missing day ends a spell. ``days`` holds one row per city and day."""
    alerts = days.where(F.col("day").isNotNull() & (daily_alert("temp_max", "wind_max", rule) == 1))
    # Within a run, the day and its place among the city's alert days rise together.
    place = F.row_number().over(Window.partitionBy(*CITY).orderBy("day"))
    return (alerts.withColumn("_run", F.date_sub("day", place)).groupBy(*CITY, "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
                 F.max("temp_max").alias("max_temperature"), F.max("wind_max").alias("max_wind"))
            .drop("_run"))


def forecast_year(days: DataFrame, year: int, reach: int = 15) -> DataFrame:
    """Expected daily maximum temperature of every city on each day of ``year``: the mean over all
    earlier years of the days at most ``reach`` calendar days away, across the turn of the year too. It
    follows the season within a month, which the monthly ``baseline`` beside it cannot.

    Only months with an earlier day of the city are forecast; a day without one within reach gets the
    baseline. The history is first reduced to a row per city and calendar day."""
    known = days.dropna(subset=[*CITY, "day", "temp_max"]).where(F.year("day") < year)
    # Position in a leap year, so that a date has the same one every year.
    place = F.dayofyear(F.make_date(F.lit(2024), F.month("day"), F.day("day")))
    daily = known.groupBy(*CITY, F.month("day").alias("month"), place.alias("place")).agg(
        F.sum("temp_max").alias("total"), F.count("*").alias("n"))
    months = daily.groupBy(*CITY, "month").agg((F.sum("total") / F.sum("n")).alias("baseline"))
    first = F.make_date(F.lit(year), F.col("month"), F.lit(1))
    wanted = (months.withColumn("day", F.explode(F.sequence(first, F.last_day(first))))
              .select(*CITY, "day", "baseline", place.alias("place"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("n")))
    # Days near the turn of the year also count on its other side.
    around = daily.withColumn("place", F.explode(F.array(F.col("place") - 366, "place", F.col("place") + 366)))
    near = Window.partitionBy(*CITY).orderBy("place").rangeBetween(-reach, reach)
    summed = (wanted.unionByName(around.drop("month"), allowMissingColumns=True)
              .withColumns({"_total": F.sum("total").over(near), "_n": F.sum("n").over(near)}).where(F.col("day").isNotNull()))
    return summed.select(*CITY, "day", F.coalesce(F.try_divide("_total", "_n"), "baseline").alias("forecast"), "baseline")
