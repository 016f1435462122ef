"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation; there is no Python UDF in the package."""

from stratocast.functions.alerts import (
    alert_flag, alert_level, daily_alert, heat_alert_level, wind_alert_level,
)
from stratocast.functions.rules import (
    alert_anomaly, anomaly_type, any_true, temp_anomaly, wind_anomaly,
)
from stratocast.functions.timeparse import (
    calendar_month, calendar_year, parse_day, parse_event_time,
)
from stratocast.functions.jsoncodec import decode_json_object, to_json_message, with_json_object

__all__ = [
    "alert_flag", "alert_level", "daily_alert", "heat_alert_level", "wind_alert_level",
    "alert_anomaly", "anomaly_type", "any_true", "temp_anomaly", "wind_anomaly",
    "calendar_month", "calendar_year", "parse_day", "parse_event_time",
    "decode_json_object", "to_json_message", "with_json_object",
]
