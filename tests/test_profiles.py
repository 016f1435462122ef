"""Seasonal profile, coverage and plausibility checks, enrichment on both bases."""

import datetime as dt
import math

import pytest

from stratocast.operators import profiles

HISTORY_SCHEMA = "country string, city string, day date, temp_max double, wind_max double"


def _five_days(spark):
    rows = [("X", "A", dt.date(2020, 1, d), t, w)
            for d, (t, w) in enumerate([(10.0, 8.0), (20.0, 12.0), (25.0, 10.0), (5.0, 20.0), (None, None)], 1)]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_profile_means_and_alert_probability(spark):
    p = profiles.seasonal_profile(_five_days(spark)).collect()
    assert len(p) == 1
    r = p[0]
    assert (r.month, r.avg_temperature, r.avg_wind_speed, r.alert_probability) == (1, 15.0, 12.5, 0.4)
    inc = profiles.incomplete_cities(profiles.seasonal_profile(_five_days(spark))).collect()
    assert [(r.city, r.nb_months) for r in inc] == [("A", 1)]


def test_profile_basis_enrichment_degenerates_to_the_mean(spark):
    e = profiles.enrich_profile(profiles.seasonal_profile(_five_days(spark))).first()
    assert e.temp_std is None and e.wind_std is None
    assert e.temp_min == e.temp_max == e.temp_q25 == e.temp_median == e.temp_q75 == 15.0
    assert e.wind_min == e.wind_max == e.wind_q25 == e.wind_median == e.wind_q75 == 12.5


def test_daily_basis_enrichment(spark):
    e = profiles.enrich_profile_daily(_five_days(spark)).first()
    assert e.avg_temperature == 15.0 and e.alert_probability == 0.4
    assert e.temp_std == pytest.approx(9.128709, abs=1e-6)
    assert e.wind_std == pytest.approx(5.259911, abs=1e-6)
    assert (e.temp_min, e.temp_q25, e.temp_median, e.temp_q75, e.temp_max) == (5, 5, 10, 20, 25)
    assert (e.wind_min, e.wind_q25, e.wind_median, e.wind_q75, e.wind_max) == (8, 8, 10, 12, 20)


def test_plausibility_and_null_keys(spark):
    rows = [("X", "A", 1, 15.0, 10.0, 0.1), ("X", "A", 2, 61.0, 10.0, 0.1),
            ("X", "A", 3, None, 10.0, 0.1), ("X", "A", 4, -50.0, 60.0, 0.1),
            (None, "B", 1, 10.0, 10.0, 0.0), ("X", "C", None, 10.0, 10.0, 0.0)]
    p = spark.createDataFrame(rows, "country string, city string, month int, avg_temperature double,"
                                    " avg_wind_speed double, alert_probability double")
    bad = sorted(r.month for r in profiles.implausible_profiles(p).collect())
    assert bad == [2, 3]
    kept = profiles.enrich_profile(p).collect()
    assert sorted((r.city, r.month) for r in kept) == [("A", 1), ("A", 4)]


def test_quartiles_on_a_large_group_stay_within_rank_error(spark):
    n = 50_000
    df = spark.range(n).selectExpr(
        "'X' AS country", "'A' AS city", "DATE'2020-01-01' AS day",
        "CAST((id * 7919) % 50000 AS DOUBLE) / 1000 AS temp_max", "CAST(id % 37 AS DOUBLE) AS wind_max")
    e = profiles.enrich_profile_daily(df).first()
    # temp_max * 1000 is a permutation of 0..n-1, so it is the value's 0-based rank.
    for p, v in ((0.25, e.temp_q25), (0.5, e.temp_median), (0.75, e.temp_q75)):
        assert abs((round(v * 1000) + 1) - math.ceil(p * n)) <= n / 10000


def test_dispersion_and_quartiles_operators(spark):
    df = _five_days(spark).withColumnRenamed("temp_max", "t")
    d = profiles.dispersion(df, ("city",), ("t",)).first()
    assert d.t_std == pytest.approx(9.128709, abs=1e-6) and (d.t_min, d.t_max) == (5.0, 25.0)
    q = profiles.quartiles(df, ("city",), ("t",)).first()
    assert (q.t_q25, q.t_median, q.t_q75) == (5.0, 10.0, 20.0)
