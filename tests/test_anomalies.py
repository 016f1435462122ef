"""Anomaly rules, their order and three-valued logic, and the baseline join."""

import datetime as dt

from stratocast.operators.anomalies import (
    anomaly_report, attach_baseline, classify, detect_anomalies, unmatched_readings,
)
from stratocast.operators.grading import grade_readings

READING_SCHEMA = ("msg_offset long, city string, country string, latitude double, longitude double,"
                  " temperature double, windspeed double, event_time timestamp")
BASELINE_SCHEMA = ("country string, city string, month int, temp_mean double, wind_mean double,"
                   " wind_std double, alert_probability double")
JAN = dt.datetime(2024, 1, 10, 12, 0)


def _graded(spark, rows):
    df = spark.createDataFrame(
        [(i, c, "X", 1.0, 2.0, t, w, ts) for i, (c, t, w, ts) in enumerate(rows)], READING_SCHEMA)
    return grade_readings(df)


def _baseline(spark, prob=0.1, wind_std=2.0):
    return spark.createDataFrame([("X", "A", 1, 15.0, 8.0, wind_std, prob)], BASELINE_SCHEMA)


def _report(spark, rows, **kw):
    out = detect_anomalies(_graded(spark, rows), _baseline(spark, **kw)).collect()
    return {r.msg_offset: (r.variable, r.observed_value, r.expected_value) for r in out}


def test_rules_order_and_boundaries(spark):
    rows = [("A", 20.0, 5.0, JAN), ("A", 20.1, 5.0, JAN), ("A", 9.9, 30.0, JAN),
            ("A", 15.0, 12.1, JAN), ("A", 15.0, 12.0, JAN), ("A", None, 12.1, JAN),
            ("A", 15.0, None, JAN), ("A", 40.0, 30.0, dt.datetime(2024, 2, 1)),
            ("B", 40.0, 30.0, JAN)]
    got = _report(spark, rows)
    assert got == {
        1: ("temperature", 20.1, 15.0),
        2: ("temperature", 9.9, 15.0),
        3: ("wind", 12.1, 8.0),
        4: ("alert", None, 0.1),
        5: ("wind", 12.1, 8.0),
        6: ("alert", None, 0.1),
    }


def test_probability_at_limit_and_missing_spread(spark):
    assert _report(spark, [("A", 15.0, 12.0, JAN)], prob=0.2) == {}
    assert _report(spark, [("A", 15.0, 30.0, JAN)], wind_std=None) == {0: ("alert", None, 0.1)}


def test_unknown_outcomes_stay_visible(spark):
    joined = attach_baseline(_graded(spark, [("B", 15.0, 30.0, JAN), ("A", None, 5.0, JAN)]),
                             _baseline(spark))
    rows = {r.msg_offset: r for r in classify(joined).collect()}
    assert rows[0].temp_anomaly is None and rows[0].is_anomaly is None
    assert rows[0].anomaly_type == "none"
    assert rows[1].temp_anomaly is None and rows[1].wind_anomaly is False
    assert rows[1].alert_anomaly is False and rows[1].is_anomaly is None
    assert anomaly_report(classify(joined)).count() == 0


def test_unmatched_readings_counts_case_and_null_keys(spark):
    rows = [("A", 1.0, 1.0, JAN), ("a", 1.0, 1.0, JAN), ("a", 1.0, 1.0, JAN),
            (None, 1.0, 1.0, JAN), ("A", 1.0, 1.0, None)]
    got = sorted((r.city or "", r.month or 0, r.readings)
                 for r in unmatched_readings(_graded(spark, rows), _baseline(spark)).collect())
    assert got == [("", 1, 1), ("A", 0, 1), ("a", 1, 2)]
