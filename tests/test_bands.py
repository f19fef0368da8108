"""Band edges, risk score and rounding against hand-worked values and Python."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from gustline.functions.bands import (
    rain_category,
    risk_band,
    risk_score,
    temp_category,
    weather_label,
    wind_category,
)


def _eval(spark, expr_fn, values, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_temperature_bands(spark):
    cases = {-15.1: "Extreme Freezing", -15.0: "Very Freezing", -5.0: "Freezing", 0.0: "Very Cold",
             10.0: "Cold", 18.0: "Moderate", 25.0: "Hot", 32.0: "Very Hot", 40.0: "Extreme Hot"}
    assert _eval(spark, temp_category, list(cases)) == list(cases.values())


def test_rain_bands(spark):
    cases = [(0.0, "Dry"), (-1.0, "Light Rain"), (0.1, "Light Rain"), (2.5, "Light Rain"), (2.6, "Moderate Rain"),
             (10.0, "Moderate Rain"), (10.1, "Heavy Rain"), (50.0, "Heavy Rain"), (50.1, "Extreme Rain")]
    assert _eval(spark, rain_category, [c[0] for c in cases]) == [c[1] for c in cases]


def test_wind_bands(spark):
    cases = [(9.9, "Calm"), (10.0, "Breezy"), (30.0, "Breezy"), (30.1, "Strong Wind"), (50.0, "Strong Wind"),
             (50.1, "Gale"), (75.0, "Gale"), (75.1, "Severe Storm")]
    assert _eval(spark, wind_category, [c[0] for c in cases]) == [c[1] for c in cases]


def test_null_input_gives_null_band(spark):
    for fn in (temp_category, rain_category, wind_category, risk_band):
        assert _eval(spark, fn, [None]) == [None]


def test_risk_bands(spark):
    assert _eval(spark, risk_band, [20.0, 20.01, 50.0, 50.01, 0.0]) == ["low", "moderate", "moderate", "extreme", "low"]


@pytest.mark.parametrize(
    "rain,wind,tmax,tmin,expected",
    [
        (0, 0, 21.5, 21.5, 0.00),
        (25, 37.5, 31.5, 21.5, 50.00),
        (50, 75, 41.5, 20, 100.00),
        (120, 200, 55, 30, 100.00),
        (0, 15, 10, -3.5, 32.50),
        (0, 40, 21.5, 21.5, 20.00),
        (0.1, 0, 21.5, 21.5, 0.07),
        (2.1, 0, 21.5, 21.5, 1.57),
        (0, 0, 31.5, None, 12.50),
        (None, 0, 21.5, 21.5, None),
    ],
)
def test_risk_score_cases(spark, rain, wind, tmax, tmin, expected):
    vals = tuple(None if v is None else float(v) for v in (rain, wind, tmax, tmin))
    df = spark.createDataFrame([vals], "r double, w double, hi double, lo double")
    got = df.select(risk_score("r", "w", "hi", "lo")).first()[0]
    assert got == expected


def test_risk_score_matches_python_rounding(spark):
    rng = random.Random(7)
    rows = [
        (rng.randint(0, 700) / 10, rng.randint(0, 900) / 10, rng.randint(-250, 500) / 10, rng.randint(-300, 400) / 10)
        for _ in range(20000)
    ]
    df = spark.createDataFrame(rows, "r double, w double, hi double, lo double")
    got = [x[0] for x in df.select(risk_score("r", "w", "hi", "lo")).collect()]
    expected = [brute.risk_score(*r) for r in rows]
    assert got == expected


def test_weather_labels(spark):
    got = _eval(spark, weather_label, [0, 3, 45, 99, 4, None, 32], dtype="int")
    assert got == ["Clear sky", "Overcast", "Fog", "Thunderstorm with heavy hail", None, None, None]
