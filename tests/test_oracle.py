"""Every job with check SQL returns the same rows as that SQL run by DuckDB over
the same tables (the small table set and the odd one with nulls and repeats)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from stratocast.plans import anomalies, climate, history, ingest, live, streams
from tests.conftest import data_dir

TABLES = ("weather_messages", "history_messages", "places", "geocoder_responses",
          "current_responses", "archive_responses")
STREAM_MODULES = (streams,)


def _pairs():
    out = []
    for module in (live, history, climate, anomalies, ingest, streams):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower() + "_job")
                out.append(pytest.param(job, getattr(module, name), module in STREAM_MODULES,
                                        id=name[:-4].lower()))
    return out


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in sorted(v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,streaming", _pairs())
def test_job_matches_check_sql(spark, table_set, job, sql, streaming):
    root = os.path.join(data_dir(), table_set)
    if streaming and table_set != "sf0.001":
        pytest.skip("streaming jobs are compared on the small set only")
    df = job(spark, root)
    got = _sorted([tuple(_canon(x) for x in r) for r in df.collect()])
    con = _duck(root)
    expected_rows = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    expected = _sorted([tuple(_canon(x) for x in r) for r in expected_rows])
    assert df.columns == columns
    assert len(got) == len(expected)
    assert got == expected
