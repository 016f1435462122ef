"""Sliding windows, climate records and dashboard feeds on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from stratocast.operators.feeds import current_conditions, latest_by_arrival, recent_series
from stratocast.operators.grading import grade_readings
from stratocast.operators.records import climate_records

READING_SCHEMA = ("msg_offset long, city string, country string, latitude double, longitude double,"
                  " temperature double, windspeed double, event_time timestamp")


def _at(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def _graded(spark, rows):
    return grade_readings(spark.createDataFrame(rows, READING_SCHEMA))


def test_records_global_and_per_city(spark):
    d = dt.date
    rows = [("X", "A", d(2020, 7, 1), 40.0, 20.0, 10.0), ("X", "A", d(2021, 7, 1), 40.0, None, 12.0),
            ("X", "B", d(2020, 1, 10), 0.0, -15.0, 30.0), ("X", "B", d(2020, 2, 10), None, -5.0, 55.0),
            ("X", "B", d(2020, 2, 10), None, -5.0, 55.0)]
    h = spark.createDataFrame(rows, "country string, city string, day date, temp_max double,"
                                    " temp_min double, wind_max double")
    g = climate_records(h).collect()
    assert len(g) == 1
    r = g[0]
    assert (r.city, r.country) == ("A", "X")
    assert (r.hottest_day.date, r.hottest_day.value) == (d(2020, 7, 1), 40.0)
    assert (r.coldest_day.date, r.coldest_day.value) == (d(2020, 1, 10), -15.0)
    assert (r.strongest_wind.date, r.strongest_wind.value) == (d(2020, 2, 10), 55.0)
    per = {r.city: r for r in climate_records(h, by=("country", "city")).collect()}
    assert per["A"].coldest_day.date == d(2020, 7, 1) and per["A"].strongest_wind.value == 12.0
    assert per["B"].hottest_day.date == d(2020, 1, 10)
    assert climate_records(h.limit(0)).count() == 0
    empty_measure = climate_records(h.filter(F.col("city") == "B").withColumn("temp_max", F.lit(None).cast("double")),
                                    by=("country", "city")).first()
    assert empty_measure.hottest_day is None


def test_latest_feeds(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(seconds=i // 2), float(i), float(i), base) for i in range(1, 61)]
    df = spark.createDataFrame(rows, "msg_offset long, msg_time timestamp, temperature double,"
                                     " windspeed double, event_time timestamp")
    latest = latest_by_arrival(df).collect()
    assert [r.msg_offset for r in latest] == list(range(60, 10, -1))
    assert [r["rank"] for r in latest] == list(range(1, 51))
    series = recent_series(df).collect()
    assert [r.msg_offset for r in series] == list(range(41, 61))
    assert [r.idx for r in series] == list(range(20))


def test_current_conditions_ties_go_to_latest_arrival(spark):
    t = dt.datetime(2024, 1, 1, 12)
    rows = [(1, t, "A", "X", t, 1.0), (2, t, "A", "X", t, 2.0), (3, t, "A", "X", t - dt.timedelta(hours=1), 3.0),
            (4, t, "B", None, t, 4.0), (5, t, None, "X", t, 5.0)]
    df = spark.createDataFrame(rows, "msg_offset long, msg_time timestamp, city string, country string,"
                                     " event_time timestamp, temperature double")
    g = df.withColumns({"windspeed": F.lit(1.0), "wind_alert_level": F.lit("level_0"),
                        "heat_alert_level": F.lit("level_0")})
    got = {(r.country, r.city): r.msg_offset for r in current_conditions(g).collect()}
    assert got == {("X", "A"): 2, (None, "B"): 4}


def test_single_records_agree_with_the_combined_aggregate(spark):
    from stratocast.operators.records import coldest_day, hottest_day, strongest_wind
    d = dt.date
    rows = [("X", "A", d(2020, 7, 1), 40.0, 20.0, 10.0), ("Y", "B", d(2020, 7, 1), 40.0, -15.0, None),
            ("X", "A", None, 41.0, None, 55.0), ("X", "C", d(2019, 1, 1), None, -15.0, 55.0)]
    h = spark.createDataFrame(rows, "country string, city string, day date, temp_max double,"
                                    " temp_min double, wind_max double")
    both = climate_records(h).first()
    assert hottest_day(h).first().hottest_day == both.hottest_day == (None, 41.0)
    assert coldest_day(h).first().coldest_day == both.coldest_day == (d(2019, 1, 1), -15.0)
    assert strongest_wind(h).first().strongest_wind == both.strongest_wind == (d(2019, 1, 1), 55.0)
    per = {r.city: r.hottest_day for r in hottest_day(h, by=("country", "city")).collect()}
    assert per == {"A": (None, 41.0), "B": (d(2020, 7, 1), 40.0), "C": None}
