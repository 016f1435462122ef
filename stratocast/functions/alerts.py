"""Alert banding of live readings and alert days of the daily history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratocast.config import LEVEL_0, LEVEL_1, LEVEL_2, AlertBands, DailyAlert


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_level(measure: Column | str, low: float, high: float,
                null_level: str | None = LEVEL_2) -> Column:
    """Band a measure: < low is level_0, low..high inclusive is level_1, > high is
    level_2. A NULL measure gets ``null_level`` (level_2 by default, as a NULL fails
    both bands; pass None to leave the level unknown)."""
    m = _col(measure)
    banded = (F.when(m < low, F.lit(LEVEL_0))
              .when(m <= high, F.lit(LEVEL_1))
              .when(m > high, F.lit(LEVEL_2)))
    if null_level is None:
        return banded
    return F.when(m.isNull(), F.lit(null_level)).otherwise(banded)


def wind_alert_level(windspeed: Column | str = "windspeed",
                     bands: AlertBands = AlertBands()) -> Column:
    return alert_level(windspeed, bands.wind_low, bands.wind_high, bands.null_level)


def heat_alert_level(temperature: Column | str = "temperature",
                     bands: AlertBands = AlertBands()) -> Column:
    return alert_level(temperature, bands.heat_low, bands.heat_high, bands.null_level)


def alert_flag(level: Column | str) -> Column:
    """1 when a level is level_1 or level_2, else 0 (a NULL level included)."""
    return F.when(_col(level).isin(LEVEL_1, LEVEL_2), F.lit(1)).otherwise(F.lit(0))


def daily_alert(temp_max: Column | str = "temp_max", wind_max: Column | str = "wind_max",
                rule: DailyAlert = DailyAlert()) -> Column:
    """1 when temp_max >= rule.temp or wind_max >= rule.wind, else 0; an unknown
    result (both measures missing, or one missing and the other below) is 0."""
    hit = (_col(temp_max) >= rule.temp) | (_col(wind_max) >= rule.wind)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))
