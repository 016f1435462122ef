"""The profile state: loads merged one by one equal one run over all of them."""

import json
import math
import os

import pytest

from stratocast.operators import profile_state
from stratocast.operators.decode import decode_history
from stratocast.plans import history, stages
from stratocast.schemas import PROFILE_STATE
from tests.conftest import data_dir


def by_key(df, *more):
    return {tuple(r[k] for k in (*more, "country", "city", "month")): r.asDict() for r in df.collect()}


def same(a, b):
    return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_last_rows_equal_the_profile_of_the_whole_history(spark):
    root = os.path.join(data_dir(), "odd")
    updates = by_key(history.update_profile_job(spark, root), "load_day")
    last, days = {}, {}
    for (day, *key), row in sorted(updates.items(), key=lambda u: u[0][0]):
        assert row["days"] > days.get(tuple(key), 0)
        last[tuple(key)], days[tuple(key)] = row, row["days"]
    whole = by_key(history.enrich_profile_daily_job(spark, root))
    assert {k for k, row in last.items() if row["plausible"]} == set(whole)
    assert all(same(last[k][c], v) for k, row in whole.items() for c, v in row.items())


@pytest.fixture()
def loads(spark):
    """Made-up messages of three loads; the third brings measures to a month without any."""
    def load(*values):
        rows = [(json.dumps({"city": c, "country": "X", "date": f"2020-{m:02d}-05", "temp_max": t, "wind_max": w}),) for c, m, t, w in values]
        return spark.createDataFrame(rows, "value string")
    return [load(("a", 1, 10.1, 5.0), ("a", 1, 10.1, None), ("b", 2, None, None)),
            load(("a", 1, 10.1, 7.0), ("c", 3, 90.0, 1.0)), load(("b", 2, 3.0, 4.0), ("a", 1, 30.5, 2.0), (None, 1, 1.0, 1.0))]


def test_a_load_run_again_counts_once(spark, scratch, loads):
    previous = None
    for k, load in enumerate(loads):
        for _ in range(2):
            changed = stages.run_profile_update(spark, load, f"{scratch}/{k}", previous, f"{scratch}/enriched")
        previous = f"{scratch}/{k}"
    assert {key[1]: row["days"] for key, row in by_key(changed).items()} == {"a": 4, "b": 2}
    together = profile_state.profile_rows(profile_state.load_state(decode_history(loads[0].union(loads[1]).union(loads[2]), keep=())))
    merged = by_key(profile_state.profile_rows(spark.read.schema(PROFILE_STATE).parquet(previous)))
    assert all(same(merged[k][c], v) for k, row in by_key(together).items() for c, v in row.items())
    assert {r.city for r in stages.read_enriched(spark, f"{scratch}/enriched").collect()} == {"a", "b"}
