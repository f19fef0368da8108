"""Hazard bands, the weighted risk score and label lookups as column expressions.

All of them compile into whole-stage code; none evaluates Python per row.
A NULL input gives a NULL band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temp_category(tmax: Column | str) -> Column:
    """Nine bands of the daily maximum temperature; each bound is exclusive."""
    t = _col(tmax)
    expr = F.when(t.isNull(), F.lit(None).cast("string"))
    for bound, label in C.TEMP_BANDS:
        expr = expr.when(t < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(C.TEMP_TOP))


def rain_category(rain: Column | str) -> Column:
    """Five bands of the daily rain sum: exactly 0 is Dry, bounds inclusive."""
    r = _col(rain)
    expr = F.when(r.isNull(), F.lit(None).cast("string")).when(r == F.lit(0.0), F.lit(C.RAIN_DRY))
    for bound, label in C.RAIN_BANDS:
        expr = expr.when(r <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(C.RAIN_TOP))


def wind_category(wind: Column | str) -> Column:
    """Five bands of the daily maximum wind speed: below 10 is Calm, then inclusive bounds."""
    w = _col(wind)
    expr = F.when(w.isNull(), F.lit(None).cast("string")).when(w < F.lit(C.WIND_CALM_BELOW), F.lit(C.WIND_CALM))
    for bound, label in C.WIND_BANDS:
        expr = expr.when(w <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(C.WIND_TOP))


def round2_exact(x: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value, ties to even.

    Spark's round/bround first turn the double into its shortest decimal text,
    so 0.075 (stored as 0.07499...) would round up; format_number works on the
    exact binary expansion, which is what scores must match.
    """
    return F.call_function("format_number", x, F.lit("0.00")).try_cast("double")


def risk_score(rain: Column | str, wind: Column | str, tmax: Column | str, tmin: Column | str,
               weights: tuple = (C.RAIN_WEIGHT, C.WIND_WEIGHT, C.TEMP_WEIGHT),
               limits: tuple = (C.RAIN_CAP_MM, C.WIND_CAP_KMH, C.TEMP_DEVIATION_CAP_C)) -> Column:
    """Weighted 0-100 risk: 37.5% rain (capped at 50 mm), 37.5% wind (capped at
    75 km/h), 25% temperature deviation from 21.5 C (capped at 20 C), unless other
    weights and limits are given in this order.

    A NULL tmin is ignored (the deviation uses tmax alone); a NULL rain, wind or
    tmax gives a NULL score.
    """
    r, w, hi, lo = _col(rain), _col(wind), _col(tmax), _col(tmin)
    rain_part = F.least(r / F.lit(float(limits[0])), F.lit(1.0))
    wind_part = F.least(w / F.lit(float(limits[1])), F.lit(1.0))
    dev = F.greatest(F.abs(hi - F.lit(C.COMFORT_TEMP_C)), F.abs(lo - F.lit(C.COMFORT_TEMP_C)))
    temp_part = F.least(dev / F.lit(float(limits[2])), F.lit(1.0))
    raw = (
        F.lit(float(weights[0])) * rain_part + F.lit(float(weights[1])) * wind_part + F.lit(float(weights[2])) * temp_part
    ) * F.lit(100.0)
    return F.when(r.isNull() | w.isNull() | hi.isNull(), F.lit(None).cast("double")).otherwise(round2_exact(raw))


def risk_band(score: Column | str) -> Column:
    """'extreme' above 50, 'moderate' above 20, else 'low'; NULL stays NULL."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > F.lit(C.RISK_EXTREME_ABOVE), F.lit("extreme"))
        .when(s > F.lit(C.RISK_MODERATE_ABOVE), F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def weather_label(code: Column | str) -> Column:
    """Condition name of a WMO weather code; unknown or NULL codes give NULL."""
    pairs = []
    for k, v in sorted(C.WEATHER_CODE_LABELS.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("int"))


def fetch_failure_kind(http_status: Column | str, daily: Column | str) -> Column:
    """Failure kind of a fetch: timeout, rate_limited, client, server or empty.

    NULL for a successful fetch (status 200 with a payload).
    """
    st, d = _col(http_status), _col(daily)
    return (
        F.when(st.isNull(), F.lit("timeout"))
        .when(st == 429, F.lit("rate_limited"))
        .when((st >= 400) & (st < 500), F.lit("client"))
        .when((st >= 500) & (st < 600), F.lit("server"))
        .when((st == 200) & d.isNull(), F.lit("empty"))
        .when(st == 200, F.lit(None).cast("string"))
        .otherwise(F.lit("other"))
    )
