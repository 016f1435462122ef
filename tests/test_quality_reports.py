"""Data-quality reports on hand-built rows with the edge cases each rule names."""

import datetime as dt
import json

from stratocast.operators import quality
from stratocast.operators.decode import decode_history, decode_readings
from stratocast.operators.grading import grade_readings

TOPIC = "msg_offset long, msg_time timestamp, value string"
T0 = dt.datetime(2026, 10, 1, 12, 0)


def _topic(spark, values, arrival=T0):
    return spark.createDataFrame([(i, arrival, v) for i, v in enumerate(values)], TOPIC)


def _msg(**fields):
    # Invented reading message for the test.
    return json.dumps(fields)


def test_quarantine_reasons_in_order(spark):
    values = ["<html>502</html>", "[1]", _msg(city="A", latitude=1, longitude=2, temperature=1, time="n/a"),
              _msg(city="A", longitude=2, temperature=1, time="2026-10-01T12:00"),
              _msg(city="A", latitude=1, longitude=2, time="2026-10-01T12:00"),
              _msg(city="A", latitude=1, longitude=2, windspeed=3, time="2026-10-01T12:00")]
    got = {r.msg_offset: r.reason for r in quality.quarantine(_topic(spark, values)).collect()}
    assert got == {0: "not_object", 1: "not_object", 2: "no_time", 3: "no_location", 4: "no_measure"}


def test_alert_level_counts_separate_missing_measures(spark):
    values = [_msg(windspeed=25, temperature=40), _msg(windspeed=None, temperature=10), "{oops"]
    rows = quality.alert_level_counts(grade_readings(decode_readings(_topic(spark, values)))).collect()
    got = {(r.measure, r.level): r.readings for r in rows}
    assert got[("wind", "level_2")] == 1 and got[("wind", "missing")] == 2
    assert got[("heat", "level_2")] == 1 and got[("heat", "level_0")] == 1 and got[("heat", "missing")] == 1
    assert len(got) == 8


def test_late_readings_round_delays_down(spark):
    df = spark.createDataFrame([
        (0, T0 + dt.timedelta(seconds=600), _msg(city="A", time="2026-10-01T12:00")),
        (1, T0 + dt.timedelta(seconds=601, microseconds=500000), _msg(city="A", time="2026-10-01T12:00")),
        (2, T0 - dt.timedelta(seconds=1, microseconds=1), _msg(city="A", time="2026-10-01T12:00")),
        (3, T0, _msg(city="A", time="bad")),
    ], TOPIC)
    r = quality.late_readings(decode_readings(df)).first()
    assert (r.readings, r.late_readings, r.max_delay_seconds) == (3, 1, 601)


def test_history_quality_counts(spark):
    values = [_msg(city="A", country="X", date="2020-01-01", temp_max=1, temp_min=0, wind_max=2),
              _msg(city="A", country="X", date="2020-01-01", temp_max=1, temp_min=0, wind_max=2),
              _msg(city="A", country="X", date="2020-01-04", temp_max=None, temp_min=0, wind_max=2),
              _msg(city="A", country="X", date="2020/01/02", temp_max=1, temp_min=0, wind_max=None)]
    r = quality.history_quality(decode_history(_topic(spark, values))).first()
    assert (r.row_count, r.distinct_days, r.repeated_rows, r.bad_dates) == (4, 2, 1, 1)
    assert (r.null_temp_max, r.null_temp_min, r.null_wind_max) == (1, 0, 1)
    assert (r.first_day, r.last_day, r.missing_days) == (dt.date(2020, 1, 1), dt.date(2020, 1, 4), 2)


def test_poll_quality(spark):
    # Invented stored polls: a repeated slot, an error payload, a missing windspeed.
    cw = '{"current_weather":{"temperature":%s,%s"time":"%s"}}'
    rows = [(1, "A", "X", 1.0, 2.0, T0, cw % ("1", '"windspeed":2,', "2026-10-01T12:00")),
            (2, "A", "X", 1.0, 2.0, T0 + dt.timedelta(seconds=10), cw % ("1", '"windspeed":2,', "2026-10-01T12:00")),
            (3, "A", "X", 1.0, 2.0, T0 + dt.timedelta(minutes=15), cw % ("null", "", "2026-10-01T12:15")),
            (4, "A", "X", 1.0, 2.0, T0 + dt.timedelta(minutes=20), '{"error":true}')]
    df = spark.createDataFrame(rows, "poll_id long, city string, country string, latitude double,"
                                     " longitude double, polled_at timestamp, payload string")
    r = quality.poll_quality(df).first()
    assert (r.polls, r.error_payloads, r.null_temperature, r.missing_windspeed, r.repeated_slots) == (4, 1, 1, 1, 1)
    assert (r.first_poll, r.last_poll) == (T0, T0 + dt.timedelta(minutes=20))


def test_archive_quality(spark):
    # Invented archive responses: one with a short array, a null and a bad date; one error.
    rows = [(1, "A", "X", '{"daily":{"time":["2020-01-01","2020-01-03","2020/01/04"],'
                          '"temperature_2m_max":[1,null,2],"temperature_2m_min":[1,1,1],"windspeed_10m_max":[5]}}'),
            (2, "B", "X", '{"error":true}')]
    df = spark.createDataFrame(rows, "request_id long, city string, country string, payload string")
    got = {r.request_id: r for r in quality.archive_quality(df).collect()}
    a, b = got[1], got[2]
    assert (a.has_daily, a.days, a.short_arrays) == (True, 3, 1)
    assert (a.null_temp_max, a.null_temp_min, a.null_wind_max, a.bad_dates) == (1, 0, 2, 1)
    assert (a.first_day, a.last_day, a.missing_days) == (dt.date(2020, 1, 1), dt.date(2020, 1, 3), 1)
    assert (b.has_daily, b.days, b.short_arrays, b.null_wind_max, b.first_day) == (False, 0, 0, 0, None)
