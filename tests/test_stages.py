"""The history-side stages run one after another over their own tables."""

import json
import os

from stratocast.plans import history, stages
from stratocast.sources.topics import read_topic
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_load_profile_enrich_and_publish(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    topic = f"{root}/history_messages.parquet"
    stages.run_history_load(spark, topic, f"{scratch}/history")
    stages.run_profile(spark, f"{scratch}/history", f"{scratch}/profile")
    stages.run_enrichment(spark, f"{scratch}/profile", f"{scratch}/enriched",
                             f"{scratch}/incomplete", basis="daily",
                             history_table=f"{scratch}/history")
    stages.run_records(spark, f"{scratch}/history", f"{scratch}/records")

    assert _rows(stages.read_profile(spark, f"{scratch}/profile")) == _rows(
        history.seasonal_profile_job(spark, root))
    assert _rows(spark.read.parquet(f"{scratch}/incomplete")) == _rows(
        history.incomplete_cities_job(spark, root))
    enriched_rows = stages.read_enriched(spark, f"{scratch}/enriched").count()
    assert enriched_rows == history.enrich_profile_daily_job(spark, root).count()
    messages = read_topic(spark, f"{scratch}/records").collect()
    assert len(messages) == 1
    rec = history.climate_records_job(spark, root).first()
    assert json.loads(messages[0].value)["hottest_day"]["value"] == rec.hottest_day.value

    # The enrichment replaces its whole table: a second run leaves no extra rows.
    stages.run_enrichment(spark, f"{scratch}/profile", f"{scratch}/enriched",
                             f"{scratch}/incomplete", basis="profile")
    assert stages.read_enriched(spark, f"{scratch}/enriched").count() == enriched_rows
    # The load appends: a second load stores every record again.
    stages.run_history_load(spark, topic, f"{scratch}/history")
    assert stages.landed_history(spark, f"{scratch}/history").count() == 2 * spark.read.parquet(topic).count()


def test_empty_and_missing_names_stay_apart(spark, scratch):
    """Made-up cities whose names a partition folder could not hold as they are."""
    names = ["", None, "~", "~a", "__HIVE_DEFAULT_PARTITION__", "a/b=c d", "Rome"]
    messages = [json.dumps({"city": n, "country": "X", "date": "2020-01-05", "temp_max": k}) for k, n in enumerate(names)]
    spark.createDataFrame([(k, m) for k, m in enumerate(messages)], "msg_offset long, value string") \
        .write.parquet(f"{scratch}/named")
    stages.run_history_load(spark, f"{scratch}/named", f"{scratch}/named_history")
    landed = stages.landed_history(spark, f"{scratch}/named_history")
    assert {r.city: r.temp_max for r in landed.collect()} == {n: float(k) for k, n in enumerate(names)}
    assert [r.temp_max for r in landed.where("city = ''").collect()] == [0.0]
    stages.run_profile(spark, f"{scratch}/named_history", f"{scratch}/named_profile")
    assert {r.city for r in stages.read_profile(spark, f"{scratch}/named_profile").collect()} == set(names)
