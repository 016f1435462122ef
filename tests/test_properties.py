"""Properties: the parsers and bands against brute-force Python versions on generated
inputs, invariants of the main results, and independence from partitioning."""

import datetime as dt
import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratocast.functions.alerts import alert_level
from stratocast.functions.timeparse import parse_day, parse_event_time
from stratocast.plans import anomalies, history, live
from tests.conftest import data_dir

_LAYOUT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?Z?$", re.ASCII)


def _brute_event_time(text):
    m = _LAYOUT.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int((frac or "0")[:6].ljust(6, "0")))


def _brute_day(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or "", re.ASCII):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


_two = st.integers(0, 99).map(lambda v: f"{v:02d}")
_times = st.builds(
    lambda y, mo, d, sep, h, mi, sec, frac, z: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}{sec}{frac}{z}",
    st.integers(1, 9999), _two, _two, st.sampled_from(["T", " ", "t", "_"]), _two, _two,
    st.sampled_from(["", ":00", ":59", ":60", ":7"]), st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "+01:00"]),
) | st.text(max_size=25)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(_times, min_size=1, max_size=40))
def test_event_time_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(F.unix_micros(parse_event_time("t")).alias("u")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    want = [None if (b := _brute_event_time(t)) is None else (b - epoch) // dt.timedelta(microseconds=1)
            for t in texts]
    assert got == want


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(1, 9999), _two, _two)
                      | st.text(max_size=12), min_size=1, max_size=40))
def test_day_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in df.select(parse_day("t").alias("d")).collect()] == [_brute_day(t) for t in texts]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False),
                                 st.sampled_from([10.0, 20.0, 25.0, 35.0])), min_size=1, max_size=40))
def test_bands_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m double")
    got = [r.l for r in df.select(alert_level("m", 10, 20).alias("l")).collect()]
    want = ["level_2" if v is None or v > 20 else "level_1" if v >= 10 else "level_0" for v in values]
    assert got == want


def _root():
    return os.path.join(data_dir(), "sf0.001")


def test_window_rows_cover_each_timed_reading_five_times(spark):
    root = _root()
    timed = live.grade_readings_job(spark, root).filter("event_time IS NOT NULL").count()
    total = live.window_stats_job(spark, root).agg(F.sum("total_wind_alerts")).first()[0]
    assert total == 5 * timed


def test_profiles_and_quartiles_are_well_formed(spark):
    root = _root()
    for r in history.enrich_profile_daily_job(spark, root).collect():
        assert 0 <= r.alert_probability <= 1
        assert r.temp_min <= r.temp_q25 <= r.temp_median <= r.temp_q75 <= r.temp_max
        assert r.wind_min <= r.wind_q25 <= r.wind_median <= r.wind_q75 <= r.wind_max


def test_alert_level_counts_sum_to_records(spark):
    root = _root()
    n = spark.read.parquet(f"{root}/weather_messages.parquet").count()
    rows = live.alert_level_counts_job(spark, root).collect()
    assert len(rows) == 8
    for measure in ("wind", "heat"):
        assert sum(r.readings for r in rows if r.measure == measure) == n


def test_results_do_not_depend_on_partitioning(spark):
    root = _root()
    jobs = (anomalies.detect_anomalies_daily_job, history.city_records_job, live.current_conditions_job,
            live.dedupe_readings_job, anomalies.anomaly_summary_job)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(_canon_row, job(spark, root).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _canon_row(row):
    def c(v):
        if isinstance(v, float):
            return round(v, 9) if not math.isnan(v) else None
        if hasattr(v, "asDict"):
            return tuple(c(x) for x in v)
        return v
    return tuple(str(c(v)) for v in row)
