"""Column functions: alert bands, time parsing, JSON decoding of readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratocast.config import AlertBands
from stratocast.functions.alerts import daily_alert, heat_alert_level, wind_alert_level
from stratocast.functions.timeparse import parse_day, parse_event_time
from stratocast.operators.decode import decode_history, decode_readings


def test_alert_bands_at_every_boundary(spark):
    rows = [(9.9, 24.9), (10.0, 25.0), (20.0, 35.0), (20.1, 35.1), (None, None)]
    df = spark.createDataFrame(rows, "windspeed double, temperature double")
    got = df.select(wind_alert_level().alias("w"), heat_alert_level().alias("h")).collect()
    assert [(r.w, r.h) for r in got] == [
        ("level_0", "level_0"), ("level_1", "level_1"), ("level_1", "level_1"),
        ("level_2", "level_2"), ("level_2", "level_2"),
    ]
    unknown = AlertBands(null_level=None)
    got = df.select(wind_alert_level("windspeed", unknown).alias("w"),
                    heat_alert_level("temperature", unknown).alias("h")).collect()
    assert (got[-1].w, got[-1].h) == (None, None)
    assert (got[3].w, got[3].h) == ("level_2", "level_2")


def test_daily_alert_unknown_is_not_alert(spark):
    rows = [(25.0, None), (None, 20.0), (24.9, 19.9), (None, None), (None, 5.0)]
    df = spark.createDataFrame(rows, "temp_max double, wind_max double")
    assert [r.a for r in df.select(daily_alert().alias("a")).collect()] == [1, 1, 0, 0, 0]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-15T12:15", dt.datetime(2024, 1, 15, 12, 15)),
    ("2024-01-15 12:15:30", dt.datetime(2024, 1, 15, 12, 15, 30)),
    ("2024-01-15T12:15Z", dt.datetime(2024, 1, 15, 12, 15)),
    ("2024-01-15T12:15:30.250Z", dt.datetime(2024, 1, 15, 12, 15, 30, 250000)),
    ("2024-13-15T12:15", None),
    ("2023-02-29T00:00", None),
    ("n/a", None),
    ("", None),
    ("2024-01-15", None),
    ("2024-01-15T12:15+02:00", None),
    (None, None),
])
def test_event_time_parsing_is_utc_and_never_fails(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(text,)], "t string")
        micros = df.select(F.unix_micros(parse_event_time("t")).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if expected is None:
        assert micros is None
    else:
        epoch = dt.datetime(1970, 1, 1)
        assert micros == (expected - epoch) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("text,expected", [
    ("2020-02-29", dt.date(2020, 2, 29)), ("2019-02-29", None), ("2019-01-32", None),
    ("2019/01/16", None), ("", None), ("2019-1-5", None), (" 2019-01-05", None), (None, None),
])
def test_day_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_day("d").alias("x")).first().x == expected


def test_decode_readings_handles_every_kind_of_value(spark):
    # Invented topic values, including broken and oddly typed ones.
    values = [
        '{"city":"A","country":"X","latitude":48.85,"longitude":2.35,"temperature":10,'
        '"windspeed":5.5,"winddirection":90,"time":"2024-01-15T12:15","extra":1}',
        '{"latitude":"-43.75","longitude":"172.5","temperature":null,"time":"2024-01-15T12:30"}',
        '{oops', '', 'null', '[{"city":"A"}]', '<html>502</html>', None,
        '{"city":" a ","temperature":"x","time":"x"}',
    ]
    records = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                    "msg_offset long, value string").withColumn(
        "msg_time", F.current_timestamp())
    rows = {r.msg_offset: r for r in decode_readings(records).collect()}
    assert rows[0].latitude == 48.85 and rows[0].temperature == 10.0
    assert rows[0].event_time == dt.datetime(2024, 1, 15, 12, 15)
    assert rows[1].latitude == -43.75 and rows[1].longitude == 172.5 and rows[1].city is None
    for i in range(2, 8):
        r = rows[i]
        assert all(r[c] is None for c in ("city", "country", "latitude", "temperature", "time"))
    assert rows[8].city == " a " and rows[8].temperature is None and rows[8].event_time is None


def test_decode_history_keeps_raw_date(spark):
    # Invented history messages, the last one not JSON.
    values = ['{"city":"A","country":"X","date":"2019-02-29","temp_max":1,"temp_min":null}',
              '{"city":"A","country":"X","date":"2020-02-29","temp_max":2.5,"wind_max":3}', 'x']
    records = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    rows = decode_history(records).orderBy("msg_offset").collect()
    assert rows[0].date == "2019-02-29" and rows[0].day is None and rows[0].temp_min is None
    assert rows[1].day == dt.date(2020, 2, 29) and rows[1].wind_max == 3.0
    assert rows[2].city is None and rows[2].date is None


def test_alert_flags(spark):
    from stratocast.operators.grading import grade_readings, with_alert_flags
    df = spark.createDataFrame([(1, 5.0, 30.0), (2, None, 20.0), (3, 15.0, None)],
                               "msg_offset long, windspeed double, temperature double")
    for c in ("city", "country", "latitude", "longitude"):
        df = df.withColumn(c, F.lit(None).cast("string" if c in ("city", "country") else "double"))
    df = df.withColumn("event_time", F.lit(None).cast("timestamp"))
    flags = {r.msg_offset: (r.wind_alert, r.heat_alert)
             for r in with_alert_flags(grade_readings(df)).collect()}
    assert flags == {1: (0, 1), 2: (1, 0), 3: (1, 1)}


@pytest.mark.parametrize("value", ['{"city": "A"} trailing', '{"city": "A"}}', "{'city': 'A'}", "NaN", "[]", "", "1",
                                   '{"city": "A"},{"city": "B"}', '[{"city": "A"}]'])
def test_broken_json_gives_no_reading(spark, value):
    # Deliberately malformed topic values, made up for this test.
    rows = spark.createDataFrame([(1, value)], "msg_offset long, value string")
    assert decode_readings(rows, keep=("msg_offset",)).first().city is None


def test_numbers_and_times_accept_no_extra_text(spark):
    # Made-up values that look almost right.
    value = '{"city": "A", "temperature": "NaN", "windspeed": "1d", "latitude": "-4.5", "time": "2024-01-15T12:15\\n"}'
    row = decode_readings(spark.createDataFrame([(1, value)], "msg_offset long, value string"), keep=("msg_offset",)).first()
    assert (row.city, row.temperature, row.windspeed, row.latitude, row.event_time) == ("A", None, None, -4.5, None)
