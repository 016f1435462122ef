"""The command-line jobs, run end to end on the smallest tables."""

import os

from stratocast.__main__ import _parser, endpoint, run
from stratocast.plans import anomalies, history, live
from stratocast.sources.topics import KafkaTopic, read_topic
from stratocast.sources.tables import read_table
from stratocast.schemas import GRADED_READING
from tests.conftest import data_dir


def _run(spark, *argv):
    run(spark, _parser().parse_args(list(argv)))


def test_endpoint_parsing():
    assert endpoint("kafka://broker:9092/weather_stream") == KafkaTopic("broker:9092", "weather_stream")
    assert endpoint("/data/topics/live") == "/data/topics/live"


def test_cli_runs_the_whole_chain(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    s = scratch
    _run(spark, "load-history", "--source", f"{root}/history_messages.parquet", "--table", f"{s}/history")
    _run(spark, "profile", "--history", f"{s}/history", "--table", f"{s}/profile")
    _run(spark, "enrich", "--profile", f"{s}/profile", "--table", f"{s}/enriched",
         "--incomplete", f"{s}/incomplete")
    _run(spark, "records", "--history", f"{s}/history", "--sink", f"{s}/records")
    assert read_topic(spark, f"{s}/records").count() == 1

    live_topic = f"{root}/weather_messages.parquet"
    _run(spark, "quarantine", "--source", live_topic, "--table", f"{s}/quarantine")
    assert spark.read.parquet(f"{s}/quarantine").count() == live.quarantine_messages_job(spark, root).count()
    _run(spark, "grade", "--source", live_topic, "--sink", f"{s}/graded", "--checkpoint", f"{s}/c1",
         "--starting", "earliest", "--available-now")
    assert read_topic(spark, f"{s}/graded").count() == spark.read.parquet(live_topic).count()
    _run(spark, "archive", "--source", live_topic, "--path", f"{s}/archive", "--checkpoint", f"{s}/c2",
         "--starting", "earliest", "--available-now")
    assert read_table(spark, f"{s}/archive", GRADED_READING).count() == live.grade_readings_job(spark, root).count()
    _run(spark, "windows", "--source", live_topic, "--checkpoint", f"{s}/c3", "--updates", f"{s}/updates",
         "--starting", "earliest", "--available-now")
    assert spark.read.parquet(f"{s}/updates").count() == live.window_stats_job(spark, root).count()
    _run(spark, "anomalies", "--source", f"{s}/graded", "--enriched", f"{s}/enriched",
         "--sink", f"{s}/anomaly_topic", "--path", f"{s}/anomalies", "--checkpoint", f"{s}/c4",
         "--starting", "earliest", "--available-now")
    assert read_topic(spark, f"{s}/anomaly_topic").count() == anomalies.detect_anomalies_job(spark, root).count()
    assert history.enrich_profile_job(spark, root).count() == spark.read.parquet(f"{s}/enriched").count()
