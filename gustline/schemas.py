"""Declared schemas of every table the jobs read or write.

Files are never schema-inferred: readers pass these, so a drifted file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gustline.config import METRICS


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LOCATIONS = _s(
    ("city", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("country", StringType()),
    ("iso2", StringType()),
    ("admin_name", StringType()),
    ("capital", StringType()),
    ("population", LongType()),
    ("population_proper", LongType()),
)

FORECAST_FETCHES = _s(
    ("src_seq", LongType()),
    ("run_date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("city", StringType()),
    ("admin_name", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("http_status", IntegerType()),
    ("error", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation", DoubleType()),
    ("generationtime_ms", DoubleType()),
    ("utc_offset_seconds", IntegerType()),
    ("timezone", StringType()),
    ("timezone_abbreviation", StringType()),
    ("daily_units", StringType()),
    ("daily", StringType()),
)

BRONZE = _s(
    ("src_seq", LongType()),
    ("run_date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("city", StringType()),
    ("admin_name", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("daily", StringType()),
)

ADMIN_REGION = _s(("id", LongType()), ("name", StringType()))

CITY = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("admin_id", LongType()),
)

WEATHER_DETAIL = _s(
    ("id", LongType()),
    ("city_id", LongType()),
    ("forecast_date", DateType()),
    ("temperature_2m_max", DoubleType()),
    ("temperature_2m_min", DoubleType()),
    ("precipitation_sum", DoubleType()),
    ("precipitation_probability_max", DoubleType()),
    ("wind_speed_10m_max", DoubleType()),
    ("wind_gusts_10m_max", DoubleType()),
    ("weather_code", IntegerType()),
    ("temp_category", StringType()),
    ("rain_category", StringType()),
    ("wind_category", StringType()),
    ("risk_score", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

SILVER = _s(
    ("run_date", DateType()),
    ("city", StringType()),
    ("admin_name", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("forecast_date", DateType()),
    *[(m, DoubleType()) for m in METRICS],
)

GOLD = StructType(
    SILVER.fields
    + [
        StructField("temp_category", StringType(), True),
        StructField("rain_category", StringType(), True),
        StructField("wind_category", StringType(), True),
        StructField("risk_score", DoubleType(), True),
        StructField("extracted_at", TimestampNTZType(), True),
    ]
)

FETCH_REQUESTS = _s(
    ("city", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("admin_name", StringType()),
    ("valid", BooleanType()),
)

TABLES = {
    "locations": LOCATIONS,
    "forecast_fetches": FORECAST_FETCHES,
    "admin_region": ADMIN_REGION,
    "city": CITY,
    "weather_detail": WEATHER_DETAIL,
}
