"""Streaming sinks: repeated batches, files per batch, and topics without a record."""

import datetime as dt
import glob
import os

import pytest

from stratocast.operators.decode import decode_graded_messages
from stratocast.operators.encode import graded_messages
from stratocast.plans import streams
from stratocast.schemas import GRADED_READING, TABLE_SCHEMAS

NOON = dt.datetime(2024, 1, 1, 12)


def test_event_times_survive_their_messages(spark):
    times = [NOON, NOON.replace(microsecond=123000), NOON.replace(microsecond=123456), None]
    rows = [(k, "c", "l", None, None, 1.0, 1.0, t, "level_0", "level_0") for k, t in enumerate(times)]
    graded = spark.createDataFrame(rows, GRADED_READING)
    messages = graded_messages(graded).withColumnRenamed("msg_offset", "key")
    assert '"event_time":"2024-01-01T12:00:00.123Z"' in messages.where("key = 1").first().value
    assert decode_graded_messages(messages).orderBy("msg_offset").collect() == graded.orderBy("msg_offset").collect()


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", [
    streams.window_stats_updates_job, streams.window_stats_watermarked_job, streams.reload_baseline_job,
    streams.grading_restart_job, streams.window_stats_restart_job, streams.anomaly_job_restart_job,
    streams.publish_graded_job, streams.publish_windows_job, streams.archive_readings_job, streams.archive_anomalies_job,
])
def test_jobs_on_an_empty_topic_return_no_rows(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0
