"""The temperature forecast against days that were held back."""

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from stratocast.operators.climate import forecast_year
from stratocast.plans.history import repair_history_job
from tests.conftest import data_dir


def test_forecast_beats_the_monthly_baseline_on_unseen_years(spark):
    days = repair_history_job(spark, os.path.join(data_dir(), "sf0.001"))
    for year in (2024, 2026):
        told = forecast_year(days, year)
        error = lambda c: F.avg(F.abs(F.col(c) - F.col("temp_max"))).alias(c)
        seen = told.join(days, ["country", "city", "day"]).agg(error("forecast"), error("baseline"), F.count("*").alias("n")).first()
        assert seen.n > 1000 and seen.forecast < 0.97 * seen.baseline
        assert told.exceptAll(forecast_year(days.where(F.year("day") < year), year)).count() == 0


def test_forecast_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2019, 1, 1)
    some = [start + dt.timedelta(int(k)) for k in sorted(rng.choice(2500, 400, replace=False))]
    rows = [("a", d, float(rng.normal(10, 5))) for d in some if d.month not in (6, 7)]
    rows += [("b", dt.date(2020, 2, 29), 1.0), ("b", dt.date(2021, 12, 31), 7.0), ("c", dt.date(2024, 5, 5), 1.0), ("c", dt.date(2020, 5, 5), None)]
    days = spark.createDataFrame([("land", c, d, t) for c, d, t in rows], "country string, city string, day date, temp_max double")
    place = lambda d: d.replace(year=2024).timetuple().tm_yday
    want = {}
    for city in "abc":
        known = [(d, t) for c, d, t in rows if c == city and t is not None and d.year < 2024]
        for k in range(366):
            day = dt.date(2024, 1, 1) + dt.timedelta(k)
            month = [t for d, t in known if d.month == day.month]
            near = [t for d, t in known if min(abs(place(d) - place(day)), 366 - abs(place(d) - place(day))) <= 15]
            if month:
                want[city, day] = (np.mean(near or month), np.mean(month))
    got = {(r.city, r.day): (r.forecast, r.baseline) for r in forecast_year(days, 2024).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(a, b, rel_tol=1e-9) for k in want for a, b in zip(got[k], want[k]))
