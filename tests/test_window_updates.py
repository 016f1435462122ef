"""The window job's micro-batches: only changed rows, rising totals, last row final."""

import os

from pyspark.sql import functions as F

from stratocast.plans.live import window_stats_job
from stratocast.plans.streams import latest_updates, window_stats_updates_job
from tests.conftest import data_dir

KEY = ["window_start", "latitude", "longitude"]


def test_updates_describe_the_first_readings_of_each_window(spark):
    root = os.path.join(data_dir(), "sf0.001")
    updates = window_stats_updates_job(spark, root).cache()
    assert updates.select("batch_id").distinct().count() > 1
    assert updates.groupBy("batch_id", *KEY).count().where("count > 1").count() == 0
    totals = F.transform(F.sort_array(F.collect_list(F.struct("batch_id", "total_wind_alerts"))), lambda r: r["total_wind_alerts"])
    found = {tuple(r[k] for k in KEY): r.totals for r in updates.groupBy(*KEY).agg(totals.alias("totals")).collect()}
    assert all(a < b for t in found.values() for a, b in zip(t, t[1:]))
    final = {tuple(r[k] for k in KEY): r.total_wind_alerts for r in window_stats_job(spark, root).collect()}
    assert {k: t[-1] for k, t in found.items()} == final


def test_last_values_are_picked_without_sorting(spark):
    rows = [(0, 1.0, 5.0, 1), (1, 1.0, None, 2), (0, None, 3.0, 1), (2, None, 4.0, 3), (1, None, 9.0, 2)]
    updates = spark.createDataFrame(rows, "batch_id long, latitude double, avg_temperature double, total long")
    last = latest_updates(updates, ("latitude",))
    assert sorted(map(tuple, last.collect()), key=str) == [(1.0, None, 2), (None, 4.0, 3)]
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
