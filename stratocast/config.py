"""Thresholds and settings of the weather jobs, as frozen dataclasses with the
production defaults. Measures are in the input's own unit (°C, km/h)."""

from __future__ import annotations

from dataclasses import dataclass

# Alert level labels, lowest to highest.
LEVEL_0, LEVEL_1, LEVEL_2 = "level_0", "level_1", "level_2"


@dataclass(frozen=True)
class AlertBands:
    """Live alert bands: below ``low`` is level_0, ``low..high`` inclusive is level_1,
    anything else is level_2. ``null_level`` is the level of a missing measure; the
    production jobs grade it level_2, ``None`` leaves it unknown."""

    wind_low: float = 10.0
    wind_high: float = 20.0
    heat_low: float = 25.0
    heat_high: float = 35.0
    null_level: str | None = LEVEL_2


@dataclass(frozen=True)
class DailyAlert:
    """A history day is an alert day when temp_max >= temp or wind_max >= wind."""

    temp: float = 25.0
    wind: float = 20.0


@dataclass(frozen=True)
class Plausibility:
    """Inclusive ranges a monthly profile's means must fall in to be kept."""

    temp_low: float = -50.0
    temp_high: float = 60.0
    wind_low: float = 0.0
    wind_high: float = 60.0


@dataclass(frozen=True)
class AnomalyRules:
    """Temperature: |t - mean| > temp_delta. Wind: w > mean + wind_sigmas * std.
    Alert: wind level above level_0 while the month's alert probability < max_probability."""

    temp_delta: float = 5.0
    wind_sigmas: float = 2.0
    max_probability: float = 0.2


@dataclass(frozen=True)
class WindowSpec:
    """Event-time windows: ``size`` long, starting every ``slide``."""

    size: str = "5 minutes"
    slide: str = "1 minute"


# Profile coverage: a city needs this many calendar months.
REQUIRED_MONTHS = 12
# Accuracy of the approximate quartiles (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10000
# Dashboard list sizes: readings and anomalies kept, readings charted.
FEED_SIZE = 50
SERIES_SIZE = 20
# A reading arriving more than this many seconds after its event time is late.
LATE_AFTER_SECONDS = 600
