"""Plain-Python versions of the cleaning semantics, used as test oracles.

They walk each series row by row, exactly as the rules read, with no Spark.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

METRICS = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "weather_code",
)


def parse_payload(text):
    """dict of lists, or None when the text is not a payload or lists differ in length."""
    try:
        v = json.loads(text)
    except Exception:
        try:
            v = ast.literal_eval(text.replace("NaN", "None"))
        except Exception:
            return None
    if not isinstance(v, dict):
        return None
    lists = [v.get(k) for k in ("time",) + METRICS if v.get(k) is not None]
    if not lists or any(not isinstance(x, list) for x in lists):
        return None
    if len({len(x) for x in lists}) != 1:
        return None
    return v


def to_date(x):
    if not isinstance(x, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", x):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


def to_num(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return None if math.isnan(x) else float(x)
    try:
        f = float(x)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def explode(payload):
    n = max(len(payload[k]) for k in ("time",) + METRICS if payload.get(k) is not None)
    if n == 0:
        return [(0, None, {m: None for m in METRICS})]
    out = []
    for p in range(n):
        t = payload.get("time")
        out.append((p, to_date(t[p]) if t else None,
                    {m: (to_num(payload[m][p]) if payload.get(m) is not None else None) for m in METRICS}))
    return out


def clean_series(rows):
    """rows: list of (order_key, date, metrics dict) in arrival order -> kept rows
    (order_key, date, metrics) after repair, keep-first and interpolation."""
    dates = [r[1] for r in rows]
    repaired = []
    last_i, last_d = None, None
    for i, d in enumerate(dates):
        if d is not None:
            last_i, last_d = i, d
            repaired.append(d)
        elif last_d is not None:
            repaired.append(last_d + dt.timedelta(days=i - last_i))
        else:
            nxt = next((x for x in dates[i + 1:] if x is not None), None)
            repaired.append(nxt)
    seen = set()
    kept = []
    for r, d in zip(rows, repaired):
        if d in seen:
            continue
        seen.add(d)
        kept.append([r[0], d, dict(r[2])])
    for m in METRICS:
        vals = [k[2][m] for k in kept]
        known = [i for i, v in enumerate(vals) if v is not None]
        for i, v in enumerate(vals):
            if v is not None:
                continue
            prev = [j for j in known if j < i]
            nxt = [j for j in known if j > i]
            if prev and nxt:
                a, b = prev[-1], nxt[0]
                kept[i][2][m] = (vals[b] - vals[a]) / (b - a) * (i - a) + vals[a]
            elif prev:
                kept[i][2][m] = vals[prev[-1]]
            elif nxt:
                kept[i][2][m] = vals[nxt[0]]
    return kept


def py_round2(x):
    return None if x is None else round(x, 2)


def risk_score(rain, wind, tmax, tmin):
    if rain is None or wind is None or tmax is None:
        return None
    r = min(rain / 50.0, 1.0)
    w = min(wind / 75.0, 1.0)
    dev = abs(tmax - 21.5) if tmin is None else max(abs(tmax - 21.5), abs(tmin - 21.5))
    t = min(dev / 20.0, 1.0)
    return round((0.375 * r + 0.375 * w + 0.25 * t) * 100, 2)
