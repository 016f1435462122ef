"""The live layer as a whole: its stores agree, also after restarts, and the dashboard's lists
follow the topic."""

import os

import pytest

from stratocast.operators import quality
from stratocast.plans import anomalies, inputs, live, streams
from stratocast.plans.workspace import work_path
from stratocast.sinks.topics import replay
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def test_stores_agree_after_every_job_was_restarted(spark, root):
    work = work_path(spark, "restarted")
    source, files = streams._replayed(spark, root, work)
    stores = streams.run_live_layer(spark, source, anomalies.baseline(spark, root), work, files)
    rows = quality.rows_per_day(stores).collect()
    assert all(r.archived == r.graded and r.anomaly_rows == r.anomaly_messages for r in rows)
    assert sum(r.graded for r in rows) == inputs.live_records(spark, root).count()
    assert sum(r.anomaly_rows for r in rows) == anomalies.detect_anomalies_job(spark, root).count() > 0
    assert sum(r.window_rows for r in rows) == live.window_stats_job(spark, root).count()


def test_lists_follow_every_batch_and_a_repeated_one(spark, root):
    """Every stored list equals the one made from all records up to its batch."""
    got = streams.dashboard_feeds_job(spark, root).collect()
    newest = lambda feed, b: [r.msg_offset for r in sorted(got, key=lambda r: r["rank"]) if (r.feed, r.batch_id) == (feed, b)]
    order = [r.msg_offset for r in inputs.live_records(spark, root).orderBy("msg_time", "msg_offset").select("msg_offset").collect()]
    reported = {r.msg_offset for r in anomalies.detect_anomalies_job(spark, root).collect()}
    place = {offset: k for k, offset in enumerate(order)}
    batches = sorted({r.batch_id for r in got})
    assert len(batches) > 1
    for b in batches:
        top = newest("readings", b)
        so_far = order[:place[top[0]] + 1]
        assert top == so_far[::-1][:50]
        assert newest("anomalies", b) == [o for o in so_far[::-1] if o in reported][:50]
    assert newest("readings", batches[-1]) == [r.msg_offset for r in live.latest_readings_job(spark, root).orderBy("rank").collect()]
    assert newest("anomalies", batches[-1]) == [r.msg_offset for r in anomalies.latest_anomalies_job(spark, root).orderBy("rank").collect()]


@pytest.fixture()
def single_file(spark, scratch):
    """A live topic of made-up records in one file, as ``weather_messages`` under the returned folder."""
    records = spark.range(0, 800, 1, 1).selectExpr(
        "id as msg_offset", "0 as msg_partition", "timestamp_seconds(id) as msg_time", "'{\"city\": \"Ostrel\"}' as value")
    records.write.parquet(f"{scratch}/weather_messages.parquet")
    return scratch


def test_replayed_range_has_work_for_every_core(spark, single_file):
    replay(inputs.live_records(spark, single_file), f"{single_file}/live")
    topic = spark.read.parquet(f"{single_file}/live")
    assert len(topic.inputFiles()) == spark.sparkContext.defaultParallelism > 1
    assert sorted(r.msg_offset for r in topic.collect()) == list(range(800))


def test_restarted_jobs_take_a_range_for_every_core_at_a_time(spark, single_file):
    topic, files = streams._replayed(spark, single_file, f"{single_file}/work")
    assert files == spark.sparkContext.defaultParallelism
    assert len(spark.read.parquet(topic).inputFiles()) == files * streams.REPLAY_RANGES
