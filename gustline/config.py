"""Domain constants: metric names, band thresholds, labels and score weights."""

from __future__ import annotations

# Daily forecast metrics requested per location, in request order.
METRICS = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "weather_code",
)

# The list holding the forecast dates inside a payload.
TIME_KEY = "time"

# Temperature bands on the daily maximum: (upper bound, exclusive) -> label; the
# last label takes everything at or above 40 degrees C.
TEMP_BANDS = (
    (-15.0, "Extreme Freezing"),
    (-5.0, "Very Freezing"),
    (0.0, "Freezing"),
    (10.0, "Very Cold"),
    (18.0, "Cold"),
    (25.0, "Moderate"),
    (32.0, "Hot"),
    (40.0, "Very Hot"),
)
TEMP_TOP = "Extreme Hot"
TEMP_CATEGORIES = tuple(label for _, label in TEMP_BANDS) + (TEMP_TOP,)

# Rain bands on the daily sum in mm: exactly 0 is Dry, then (upper bound,
# inclusive) -> label; above 50 mm is Extreme Rain.
RAIN_DRY = "Dry"
RAIN_BANDS = (
    (2.5, "Light Rain"),
    (10.0, "Moderate Rain"),
    (50.0, "Heavy Rain"),
)
RAIN_TOP = "Extreme Rain"
RAIN_CATEGORIES = (RAIN_DRY,) + tuple(label for _, label in RAIN_BANDS) + (RAIN_TOP,)

# Wind bands on the daily maximum speed in km/h: below 10 is Calm, then
# (upper bound, inclusive) -> label; above 75 km/h is Severe Storm.
WIND_CALM_BELOW = 10.0
WIND_CALM = "Calm"
WIND_BANDS = (
    (30.0, "Breezy"),
    (50.0, "Strong Wind"),
    (75.0, "Gale"),
)
WIND_TOP = "Severe Storm"
WIND_CATEGORIES = (WIND_CALM,) + tuple(label for _, label in WIND_BANDS) + (WIND_TOP,)

# Risk score: each part is capped at 1; weights sum to 1; the result is 0-100.
RAIN_CAP_MM = 50.0
WIND_CAP_KMH = 75.0
COMFORT_TEMP_C = 21.5
TEMP_DEVIATION_CAP_C = 20.0
RAIN_WEIGHT = 0.375
WIND_WEIGHT = 0.375
TEMP_WEIGHT = 0.25

# Risk bands of a score: above 50 extreme, above 20 moderate, else low.
RISK_EXTREME_ABOVE = 50.0
RISK_MODERATE_ABOVE = 20.0
ALERT_THRESHOLD = 20.0

# WMO weather interpretation codes and their condition names.
WEATHER_CODE_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

# Data-quality rules in the order the gate reports them.
RULE_PAYLOAD = "payload"
ROW_RULES = (
    "temperature_2m_max",
    "precipitation_sum",
    "wind_speed_10m_max",
    "forecast_date",
)
RULES = (RULE_PAYLOAD,) + ROW_RULES
TEMP_MAX_LOW = -20.0
TEMP_MAX_HIGH = 60.0

# Warehouse text columns hold at most this many characters.
NAME_MAX_CHARS = 100

# The forecast service and the request it expects.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
FETCH_TIMEOUT_S = 10.0
