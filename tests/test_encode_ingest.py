"""Message encoding round trips and shaping of stored provider responses."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stratocast.operators import ingest
from stratocast.operators.decode import decode_graded_messages
from stratocast.operators.encode import anomaly_messages, graded_messages, records_message
from stratocast.operators.grading import grade_readings

READING_SCHEMA = ("msg_offset long, city string, country string, latitude double, longitude double,"
                  " temperature double, windspeed double, event_time timestamp")


def test_graded_messages_round_trip(spark):
    rows = [(1, "Ûmbarlé", "X", 1.25, -2.5, 20.0, None, dt.datetime(2026, 10, 1, 0, 15)),
            (2, None, None, None, None, None, None, None)]
    graded = grade_readings(spark.createDataFrame(rows, READING_SCHEMA))
    msgs = graded_messages(graded).collect()
    first = json.loads(msgs[0].value)
    assert list(first) == ["city", "country", "latitude", "longitude", "temperature",
                           "event_time", "wind_alert_level", "heat_alert_level"]
    assert first["event_time"] == "2026-10-01T00:15:00.000Z"
    assert json.loads(msgs[1].value) == {"wind_alert_level": "level_2", "heat_alert_level": "level_2"}
    back = decode_graded_messages(graded_messages(graded).withColumnRenamed("msg_offset", "key"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, graded.collect()))


def test_anomaly_and_records_messages(spark):
    a = spark.createDataFrame(
        [(1, "A", "X", dt.datetime(2026, 10, 1), "alert", None, 0.1)],
        "msg_offset long, city string, country string, event_time timestamp, variable string,"
        " observed_value double, expected_value double")
    msg = json.loads(anomaly_messages(a).first().value)
    assert msg == {"city": "A", "country": "X", "event_time": "2026-10-01T00:00:00.000Z",
                   "variable": "alert", "expected_value": 0.1}
    r = spark.createDataFrame([("A", "X", (dt.date(2020, 7, 1), 40.5), (dt.date(2020, 1, 1), -3.0), None)],
                              "city string, country string, hottest_day struct<date:date,value:double>,"
                              " coldest_day struct<date:date,value:double>,"
                              " strongest_wind struct<date:date,value:double>")
    body = json.loads(records_message(r).first().value)
    assert body == {"city": "A", "country": "X", "hottest_day": {"date": "2020-07-01", "value": 40.5},
                    "coldest_day": {"date": "2020-01-01", "value": -3.0}}


def test_resolve_locations_takes_the_first_hit_of_the_latest_response(spark):
    # Invented places and geocoder answers.
    places = spark.createDataFrame(
        [(1, "city", "A", "X"), (2, "city", "B", "X"), (3, "city", "C", "X"), (4, "city", "D ", "X"),
         (5, "coords", None, None)], "place_id long, feed string, city string, country string")
    t = dt.datetime(2026, 1, 1)
    geo = spark.createDataFrame([
        (10, "A", "X", t, '{"results":[{"latitude":1.0,"longitude":2.0},{"latitude":9.0,"longitude":9.0}]}'),
        (11, "A", "X", t - dt.timedelta(days=1), '{"results":[{"latitude":5.0,"longitude":5.0}]}'),
        (12, "B", "X", t, '{"results":[]}'),
        (13, "C", "X", t, '{"generationtime_ms":1.0}'),
        (14, "D", "X", t, '{"results":[{"latitude":7.0,"longitude":8.0}]}'),
    ], "request_id long, city string, country string, requested_at timestamp, payload string")
    resolved = ingest.resolve_locations(places, geo)
    got = {r.place_id: (r.city, r.latitude, r.longitude) for r in resolved.collect()}
    assert got == {1: ("A", 1.0, 2.0), 2: ("B", None, None), 3: ("C", None, None), 4: ("D ", None, None)}
    misses = {r.place_id: r.reason for r in ingest.resolve_misses(resolved).collect()}
    assert misses == {2: "no_hit", 3: "no_hit", 4: "no_response"}


def test_flatten_current_and_poll_messages(spark):
    # Invented provider responses, one of them an error payload.
    resp = spark.createDataFrame([
        (1, "A", "X", 1.5, 2.5, '{"latitude":1.49,"current_weather":{"temperature":3.5,"windspeed":null,'
                                 '"winddirection":90,"time":"2026-10-01T00:15"}}'),
        (2, None, None, -31.47, 134.13, '{"current_weather":{"temperature":1,"time":"2026-10-01T00:30"}}'),
        (3, "A", "X", 1.5, 2.5, '{"error":true,"reason":"x"}'),
    ], "poll_id long, city string, country string, latitude double, longitude double, payload string")
    flat = {r.poll_id: r for r in ingest.flatten_current(resp).collect()}
    assert set(flat) == {1, 2} and flat[1].latitude == 1.5 and flat[1].windspeed is None
    msgs = {r.poll_id: (r.feed, json.loads(r.value)) for r in ingest.poll_messages(ingest.flatten_current(resp)).collect()}
    assert msgs[1][0] == "city" and msgs[1][1]["windspeed"] is None and msgs[1][1]["latitude"] == 1.5
    assert msgs[2][0] == "coords" and "city" not in msgs[2][1]
    assert msgs[2][1]["latitude"] == "-31.47" and float(msgs[2][1]["longitude"]) == 134.13


def test_explode_daily_pads_short_arrays_and_skips_errors(spark):
    # Invented archive responses: a short measure array, an error payload, a bad date.
    resp = spark.createDataFrame([
        (1, "A", "X", '{"daily":{"time":["2020-01-01","2020-01-02"],"temperature_2m_max":[1.0,null],'
                      '"temperature_2m_min":[0.0,-1.0],"windspeed_10m_max":[5.0]}}'),
        (2, "B", "X", '{"error":true}'),
        (3, "C", "X", '{"daily":{"time":["2019-02-29","2026-07-01","2020-03-01"],'
                      '"temperature_2m_max":[1,2,3,4]}}'),
    ], "request_id long, city string, country string, payload string")
    days = ingest.explode_daily(resp)
    got = sorted(tuple(r) for r in days.collect())
    assert got == [(1, 0, "A", "X", "2020-01-01", 1.0, 0.0, 5.0), (1, 1, "A", "X", "2020-01-02", None, -1.0, None),
                   (3, 0, "C", "X", "2019-02-29", 1.0, None, None), (3, 1, "C", "X", "2026-07-01", 2.0, None, None),
                   (3, 2, "C", "X", "2020-03-01", 3.0, None, None)]
    kept = ingest.history_range(days, "2014-01-01", "2026-06-30")
    assert sorted((r.request_id, r.pos) for r in kept.collect()) == [(1, 0), (1, 1), (3, 2)]
    msg = json.loads(ingest.history_messages(kept).filter(F.col("pos") == 1).first().value)
    assert msg == {"city": "A", "country": "X", "date": "2020-01-02", "temp_max": None,
                   "temp_min": -1.0, "wind_max": None}


def test_oddly_typed_payload_values_do_not_blank_the_response(spark):
    # Invented responses with one value of an unexpected type each.
    places = spark.createDataFrame([(1, "city", "A", "X")], "place_id long, feed string, city string, country string")
    geo = spark.createDataFrame(
        [(1, "A", "X", dt.datetime(2026, 1, 1), '{"results":[{"latitude":"43.25","longitude":true}]}')],
        "request_id long, city string, country string, requested_at timestamp, payload string")
    r = ingest.resolve_locations(places, geo).first()
    assert (r.latitude, r.longitude) == (43.25, None)
    arch = spark.createDataFrame(
        [(1, "A", "X", '{"daily":{"time":["2020-01-01","2020-01-02"],"temperature_2m_max":["n/a",2.5]}}')],
        "request_id long, city string, country string, payload string")
    assert [(r.pos, r.temp_max) for r in ingest.explode_daily(arch).orderBy("pos").collect()] == [(0, None), (1, 2.5)]
    cur = spark.createDataFrame(
        [(1, "A", "X", 1.0, 2.0, '{"current_weather":{"temperature":"warm","windspeed":3,"time":"2026-01-01T00:00"}}')],
        "poll_id long, city string, country string, latitude double, longitude double, payload string")
    f = ingest.flatten_current(cur).first()
    assert (f.temperature, f.windspeed, f.time) == (None, 3.0, "2026-01-01T00:00")
