"""Column -> Column building blocks; all JVM-side expressions, no UDFs."""

from gustline.functions.bands import (
    fetch_failure_kind,
    rain_category,
    risk_band,
    risk_score,
    temp_category,
    weather_label,
    wind_category,
)
from gustline.functions.payload import parse_daily, payload_lists

__all__ = [
    "fetch_failure_kind",
    "parse_daily",
    "payload_lists",
    "rain_category",
    "risk_band",
    "risk_score",
    "temp_category",
    "weather_label",
    "wind_category",
]
