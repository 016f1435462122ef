"""Anomaly episodes however the series are cut, and the comparison of two histories."""

import datetime as dt
from itertools import groupby

import numpy as np
import pytest

from stratocast.operators import episodes, reconcile
from stratocast.plans.workspace import materialize

START = dt.datetime(2026, 10, 1)
SERIES = ("country string, city string, event_time timestamp, msg_time timestamp, msg_offset long, "
          "variable string, gap double")


def made_series():
    """Random readings of a city with most rows, a few small ones and one with a single long event."""
    rng = np.random.default_rng(7)
    rows = []
    for city, n in (("hot", 900), ("a", 40), ("b", 1), ("", 60), ("calm", 50)):
        kinds = [None, "wind", "alert"] if city != "calm" else ["wind"]
        variable, at = None, START
        for k in range(n):
            if rng.random() < 0.3 or k == 0:
                variable = kinds[rng.integers(len(kinds))]
            at += dt.timedelta(minutes=int(rng.integers(0, 3)))  # equal times are told apart by the offset
            gap = float(rng.integers(1, 99)) if variable == "wind" else None
            rows.append(("land", city, at, START, len(rows), variable, gap))
    return rows


def expected_episodes(rows):
    out = set()
    for city, readings in groupby(rows, key=lambda r: r[1]):
        for variable, run in groupby(readings, key=lambda r: r[5]):
            run = list(run)
            if variable:
                gaps = [r[6] for r in run if r[6] is not None]
                out.add((run[0][4], "land", city, variable, run[0][2], run[-1][2], len(run), max(gaps, default=None)))
    return out


@pytest.mark.parametrize("pieces", [1, 2, 7, 64])
def test_episodes_do_not_depend_on_the_cuts(spark, pieces):
    rows = made_series()
    series = spark.createDataFrame(rows, SERIES).repartition(5)
    cut = materialize(episodes.cut_series(series, pieces))
    if pieces == 7:
        # The city with most readings is spread over most tasks.
        assert cut.where("city = 'hot'").select("piece").distinct().count() >= 5
    found = materialize(episodes.runs(cut))
    assert found.where("edge").groupBy("piece", "country", "city").count().where("count > 2").count() == 0
    assert {tuple(r) for r in episodes.join_runs(found).collect()} == expected_episodes(rows)


def test_episodes_of_no_readings(spark):
    cut = materialize(episodes.cut_series(spark.createDataFrame([], SERIES)))
    assert episodes.join_runs(materialize(episodes.runs(cut))).count() == 0


def test_all_kinds_of_findings(spark):
    day = dt.date(2020, 1, 1)
    schema = "country string, city string, day date, temp_max double, temp_min double, wind_max double"
    source = [("c", "same", day, 1.0, None, 3.0), ("c", "value", day, 1.0, 2.0, 3.0), ("c", "null", day, 1.0, 2.0, None),
              ("c", "gone", day, 1.0, 2.0, 3.0), (None, "x", day, 1.0, 2.0, 3.0), ("c", "x ", day, 1.0, 2.0, 3.0)]
    loaded = [("c", "same", day, 1.0, None, 3.0), ("c", "value", day, 1.5, 2.0, 3.0), ("c", "null", day, 1.0, 2.0, 3.0),
              ("c", "new", day, None, None, None), (None, "x", day, 1.0, 2.0, 3.0), ("c", "x", day, 1.0, 2.0, 3.0)]
    got = reconcile.reconcile_days(spark.createDataFrame(source, schema), spark.createDataFrame(loaded, schema)).collect()
    assert sorted(((r.country, r.city, r.status) for r in got), key=str) == sorted([
        ("c", "value", "differs"), ("c", "null", "differs"), ("c", "gone", "not_loaded"), ("c", "new", "not_in_source"),
        (None, "x", "not_loaded"), (None, "x", "not_in_source"), ("c", "x ", "not_loaded"), ("c", "x", "not_in_source")], key=str)
    assert [(r.source_temp_max, r.loaded_temp_max) for r in got if r.city == "value"] == [(1.0, 1.5)]


def test_the_last_request_of_a_day_counts(spark):
    day = dt.date(2020, 1, 1)
    rows = [("c", "x", day, 5, 0, START, 1.0, 1.0, 1.0), ("c", "x", day, 4, 9, START, 2.0, 2.0, 2.0),
            ("c", "x", day, 5, 1, START, 3.0, None, 3.0), ("c", "x", day, 9, 9, START - dt.timedelta(1), 4.0, 4.0, 4.0)]
    days = spark.createDataFrame(rows, "country string, city string, date date, request_id long, pos int, requested_at timestamp, "
                                       "temp_max double, temp_min double, wind_max double")
    assert [tuple(r)[3:] for r in reconcile.latest_source_days(days).collect()] == [(3.0, None, 3.0)]
