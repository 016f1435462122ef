"""Spelling of place names, and level changes wherever micro-batches are cut."""

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from stratocast.operators.conform import conform_names
from stratocast.streaming.notify import changes_of_city


def test_names_conform_to_the_known_spelling(spark):
    known = [("Land", "Élan Vital"), ("Land", "Rome"), ("Land", "ROME"), ("Land", "Oslo"), (None, "x")]
    received = {("Land", "Oslo"): ("exact", "Oslo"), ("Land", "Rome"): ("exact", "Rome"), ("land", " rome"): ("ambiguous", " rome"),
                ("LAND ", "　élan VITAL\t"): ("respelled", "Élan Vital"), ("Land", "Elan Vital"): ("unknown", "Elan Vital"),
                ("Land", "élan  vital"): ("unknown", "élan  vital"), (None, "Oslo"): ("unknown", "Oslo"), ("Land", None): ("unknown", None)}
    readings = spark.createDataFrame([(k, *names) for k, names in enumerate(received)], "msg_offset long, country string, city string")
    table = spark.createDataFrame(known, "country string, city string")
    first = conform_names(readings, table)
    assert {(r.raw_country, r.raw_city): (r.match, r.city) for r in first.collect()} == received
    again = conform_names(first.select("msg_offset", "country", "city"), table)
    assert all((r.raw_country, r.raw_city) == (r.country, r.city) for r in again.collect())


class State(SimpleNamespace):
    """A stand-in for the state that Spark keeps per city."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


@pytest.mark.parametrize("cuts", [[], [100], [1, 2, 3, 50, 199], list(range(0, 200, 7))])
def test_changes_do_not_depend_on_the_cuts(cuts):
    rng = np.random.default_rng(1)
    start = dt.datetime(2026, 1, 1)
    rows = pd.DataFrame({"msg_offset": range(200), "msg_time": [start + dt.timedelta(seconds=int(k) // 2) for k in range(200)],
                         "at": np.arange(200) // 3 * 10 + rng.integers(-20, 20, 200), "level": rng.choice(["level_0", "level_1", "level_2"], 200)})
    rows = rows.assign(measure="wind", country="l", city="c", value=1.0, event_time=start)
    expected, latest, level = [], -10**9, "level_0"
    for r in rows.itertuples():
        if r.at > latest:
            if r.level != level:
                expected.append((r.msg_offset, level, r.level))
            latest, level = r.at, r.level
    state, got = State(), []
    for batch in (rows.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])):
        mixed = batch.sample(frac=1, random_state=0)  # a batch comes in any order
        pieces = [mixed.iloc[k::3] for k in range(3)]
        for out in changes_of_city(("l", "c", "wind"), iter(pieces), state):
            got += list(out[["msg_offset", "old_level", "new_level"]].itertuples(index=False, name=None))
    assert got == expected
