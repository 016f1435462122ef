"""Jobs without check SQL, checked by exact round trip against the jobs whose
rows they carry, and by properties for the watermarked and reloading streams."""

import datetime as dt
import json
import os

import pytest

from stratocast.operators.decode import decode_graded_messages
from stratocast.plans import anomalies, history, ingest, inputs, live, streams
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def _as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_graded_messages_decode_to_graded_rows(spark, root):
    msgs = live.encode_graded_messages_job(spark, root).withColumnRenamed("msg_offset", "key")
    assert _as_rows(decode_graded_messages(msgs)) == _as_rows(live.grade_readings_job(spark, root))


def test_anomaly_messages_carry_the_report(spark, root):
    report = {r.msg_offset: r for r in anomalies.detect_anomalies_job(spark, root).collect()}
    msgs = anomalies.encode_anomaly_messages_job(spark, root).collect()
    assert len(msgs) == len(report)
    for m in msgs:
        r, body = report[m.msg_offset], json.loads(m.value)
        expected = {k: r[k] for k in ("city", "country", "variable", "observed_value", "expected_value")
                    if r[k] is not None}
        assert {k: v for k, v in body.items() if k != "event_time"} == expected
        assert body["event_time"] == r.event_time.strftime("%Y-%m-%dT%H:%M:%S.000Z")


def test_records_message_matches_records(spark, root):
    rec = history.climate_records_job(spark, root).first()
    body = json.loads(history.publish_records_job(spark, root).first().value)
    assert body["city"] == rec.city and body["country"] == rec.country
    for k in ("hottest_day", "coldest_day", "strongest_wind"):
        assert body[k] == {"date": rec[k].date.isoformat(), "value": rec[k].value}


def test_poll_messages_parse_back_to_readings(spark, root):
    flat = {r.poll_id: r for r in ingest.flatten_current_job(spark, root).collect()}
    msgs = ingest.poll_messages_job(spark, root).collect()
    assert sorted(m.poll_id for m in msgs) == sorted(flat)
    for m in msgs:
        r, body = flat[m.poll_id], json.loads(m.value)
        assert m.feed == ("city" if r.city is not None else "coords")
        if m.feed == "coords":
            assert "city" not in body and isinstance(body["latitude"], str)
        for k in ("latitude", "longitude"):
            assert float(body[k]) == r[k]
        for k in ("temperature", "windspeed", "winddirection", "time"):
            assert body[k] == r[k]


def _is_day(text):
    try:
        return dt.date.fromisoformat(text or "").isoformat() == text
    except ValueError:
        return False


def test_history_messages_cover_the_span(spark, root):
    days = {(r.request_id, r.pos): r for r in ingest.explode_daily_job(spark, root).collect()}
    msgs = ingest.history_from_archive_job(spark, root).collect()
    kept = {k for k, r in days.items() if _is_day(r.date) and "2014-01-01" <= r.date <= "2026-12-31"}
    assert {(m.request_id, m.pos) for m in msgs} == kept and len(msgs) == len(kept)
    for m in msgs:
        r, body = days[(m.request_id, m.pos)], json.loads(m.value)
        assert body == {"city": r.city, "country": r.country, "date": r.date,
                        "temp_max": r.temp_max, "temp_min": r.temp_min, "wind_max": r.wind_max}


def test_watermarked_windows_are_a_subset_of_the_batch_windows(spark, root):
    batch = {(r.window_start, r.latitude, r.longitude): r for r in live.window_stats_job(spark, root).collect()}
    out = streams.window_stats_watermarked_job(spark, root).collect()
    # A window must close if a reading arrives before the watermark has passed it, and the watermark
    # passes it in the end: both hold for readings that are on time and not among the last.
    arrived = inputs.readings(spark, root).where("event_time is not null").select("event_time", "msg_time", "latitude", "longitude").collect()
    end = max(r.event_time for r in arrived) - dt.timedelta(minutes=10)
    highest, closing = dt.datetime.min, set()
    for r in sorted(arrived, key=lambda r: r.msg_time):
        highest = max(highest, r.event_time)
        if r.event_time >= highest - dt.timedelta(minutes=10):
            first = r.event_time.replace(second=0, microsecond=0)
            closing |= {(first - dt.timedelta(minutes=k), r.latitude, r.longitude) for k in range(5)
                        if first - dt.timedelta(minutes=k - 5) <= end}
    assert closing and closing <= {(r.window_start, r.latitude, r.longitude) for r in out}
    for r in out:
        b = batch[(r.window_start, r.latitude, r.longitude)]
        assert 0 < r.total_wind_alerts <= b.total_wind_alerts


def test_reloaded_baseline_judges_each_reading_once(spark, root):
    out = streams.reload_baseline_job(spark, root).collect()
    offsets = [r.msg_offset for r in out]
    assert len(offsets) == len(set(offsets))
    first = {r.msg_offset: (r.variable, r.expected_value) for r in anomalies.detect_anomalies_job(spark, root).collect()}
    second = {r.msg_offset: (r.variable, r.expected_value)
              for r in anomalies.detect_anomalies_daily_job(spark, root).collect()}
    versions = {r.baseline_version for r in out}
    assert versions <= {1, 2} and 2 in versions
    for r in out:
        expected = first if r.baseline_version == 1 else second
        assert expected[r.msg_offset][0] == r.variable


def test_anomaly_topic_holds_the_encoded_report(spark, root):
    topic = {r.msg_offset: json.loads(r.value) for r in streams.anomaly_topic_job(spark, root).collect()}
    encoded = {r.msg_offset: json.loads(r.value)
               for r in anomalies.encode_anomaly_messages_job(spark, root).collect()}
    assert topic == encoded and topic
