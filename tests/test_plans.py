"""Physical plan shape of the main jobs: no Python evaluation, pruned scans, a
broadcast baseline join, one scan for the records, partition pruning on tables."""

import os

import pytest

from stratocast.operators.records import climate_records
from stratocast.plans import anomalies, history, inputs, live
from stratocast.schemas import GRADED_READING
from stratocast.sinks.tables import append_table
from stratocast.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("job", [
    live.grade_readings_job, live.window_stats_job, live.current_conditions_job,
    history.enrich_profile_daily_job, history.climate_records_job,
    anomalies.detect_anomalies_daily_job, anomalies.anomaly_summary_job,
])
def test_no_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(live.window_stats_job(spark, root))
    assert "ReadSchema: struct<value:string>" in plan


def test_baseline_join_is_broadcast(spark, root):
    plan = _plan(anomalies.detect_anomalies_daily_job(spark, root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_records_scan_history_once_without_sorting(spark, root):
    plan = _plan(climate_records(inputs.history(spark, root)))
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<value:string>" in plan
    assert "Sort " not in plan and "TakeOrdered" not in plan


def test_partition_filters_prune_folders(spark, scratch, root):
    rows = live.grade_readings_job(spark, root)
    path = f"{scratch}/archive"
    append_table(rows, path)
    df = read_table(spark, path, GRADED_READING).filter("country = 'Norvasse'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(country" in plan
    assert df.count() == rows.filter("country = 'Norvasse'").count()


@pytest.mark.parametrize("job", [
    live.current_conditions_job, live.dedupe_readings_job, live.window_stats_job,
    live.late_readings_job, history.city_records_job, history.history_quality_job,
    history.dedupe_history_job, anomalies.anomaly_summary_job,
])
def test_per_key_jobs_combine_map_side_and_use_no_window(spark, root, job):
    plan = _plan(job(spark, root))
    # A partial aggregate below every hash exchange: a hot key is reduced per task
    # before the shuffle, never gathered whole into one task.
    assert "partial_" in plan
    assert "Window [" not in plan and "WindowGroupLimit" not in plan
