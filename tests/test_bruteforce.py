"""Per-key operators against brute-force Python versions on generated rows with NULL
keys, repeated keys and ties."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratocast.operators.dedupe import earliest_copies
from stratocast.operators.feeds import current_conditions
from stratocast.operators.records import climate_records

NAMES = st.sampled_from([None, "A", "a", "B "])
T0 = dt.datetime(2024, 1, 1)
TIMES = st.one_of(st.none(), st.integers(0, 3).map(lambda m: T0 + dt.timedelta(minutes=m)))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _readings(draw_rows):
    rows = []
    for i, (country, city, et, mt, temp) in enumerate(draw_rows):
        rows.append((i, T0 + dt.timedelta(seconds=mt), country, city, et, temp))
    return rows


READING_ROWS = st.lists(st.tuples(NAMES, NAMES, TIMES, st.integers(0, 3),
                                  st.one_of(st.none(), st.sampled_from([1.0, 2.0]))),
                        min_size=1, max_size=30)
SCHEMA = ("msg_offset long, msg_time timestamp, country string, city string, event_time timestamp,"
          " temperature double")


@SETTINGS
@given(rows=READING_ROWS)
def test_earliest_copies(spark, rows):
    data = _readings(rows)
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted(r.msg_offset for r in earliest_copies(df, ("country", "city", "event_time")).collect())
    best = {}
    for r in data:
        key = (r[2], r[3], r[4])
        if key not in best or (r[1], r[0]) < (best[key][1], best[key][0]):
            best[key] = r
    assert got == sorted(r[0] for r in best.values())


@SETTINGS
@given(rows=READING_ROWS)
def test_current_conditions(spark, rows):
    data = _readings(rows)
    df = spark.createDataFrame(data, SCHEMA).selectExpr(
        "*", "1.0 AS windspeed", "'level_0' AS wind_alert_level", "'level_0' AS heat_alert_level")
    got = {(r.country, r.city): r.msg_offset for r in current_conditions(df).collect()}
    best = {}
    for r in data:
        if r[4] is None or r[3] is None:
            continue
        key = (r[2], r[3])
        if key not in best or (r[4], r[1], r[0]) > (best[key][4], best[key][1], best[key][0]):
            best[key] = r
    assert got == {k: v[0] for k, v in best.items()}


DAYS = st.one_of(st.none(), st.integers(0, 2).map(lambda d: dt.date(2020, 1, 1) + dt.timedelta(days=d)))
MEASURE = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 3.5]))


@SETTINGS
@given(rows=st.lists(st.tuples(NAMES, NAMES, DAYS, MEASURE, MEASURE, MEASURE), min_size=0, max_size=25))
def test_climate_records(spark, rows):
    df = spark.createDataFrame(rows, "country string, city string, day date, temp_max double,"
                                     " temp_min double, wind_max double")

    def order(v):
        return (v is None, v if v is not None else 0)

    def pick(group, idx, highest):
        cands = [r for r in group if r[idx] is not None]
        if not cands:
            return None
        best = min(cands, key=lambda r: ((-r[idx] if highest else r[idx]), order(r[2]),
                                         order(r[0]), order(r[1])))
        return best

    def as_record(r, idx):
        return None if r is None else (r[2], r[idx])

    got = climate_records(df).collect()
    if not rows:
        assert got == []
    else:
        hot = pick(rows, 3, True)
        assert len(got) == 1
        g = got[0]
        assert (g.city, g.country) == ((hot[1], hot[0]) if hot else (None, None))
        assert (None if g.hottest_day is None else tuple(g.hottest_day)) == as_record(hot, 3)
        assert (None if g.coldest_day is None else tuple(g.coldest_day)) == as_record(pick(rows, 4, False), 4)
        assert (None if g.strongest_wind is None else tuple(g.strongest_wind)) == as_record(pick(rows, 5, True), 5)
    per_city = {(r.country, r.city): r for r in climate_records(df, by=("country", "city")).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    assert set(per_city) == set(groups)
    for key, group in groups.items():
        r = per_city[key]
        assert (None if r.hottest_day is None else tuple(r.hottest_day)) == as_record(pick(group, 3, True), 3)
        assert (None if r.coldest_day is None else tuple(r.coldest_day)) == as_record(pick(group, 4, False), 4)
