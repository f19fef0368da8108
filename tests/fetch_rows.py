"""Builders of small, made-up forecast fetch rows for tests."""

from __future__ import annotations

import datetime as dt
import json

from gustline import schemas

METRICS = schemas.SILVER.fieldNames()[6:]


def payload(dates, values=None, spelling="json", **metric_lists):
    """A daily payload text: `dates` plus lists per metric (default: `values`
    for temperature_2m_max and 1.0 elsewhere)."""
    n = len(dates)
    d = {"time": list(dates)}
    for m in METRICS:
        if m in metric_lists:
            d[m] = list(metric_lists[m])
        elif m == "temperature_2m_max" and values is not None:
            d[m] = list(values)
        else:
            d[m] = [1.0] * n
    if spelling == "json":
        return json.dumps(d)
    return repr(d)


def fetch_row(src_seq, city, daily, run_date="2026-03-01", status=200, region="Test Region", lat=30.0, lng=-5.0,
              fetched_at=None):
    rd = dt.date.fromisoformat(run_date)
    ts = fetched_at or dt.datetime.combine(rd, dt.time(1, 0)) + dt.timedelta(seconds=src_seq)
    return (src_seq, rd, ts, city, region, lat, lng, status, None if status == 200 else "failed",
            None, None, None, None, None, None, None, None, daily if status == 200 else None)


def fetches(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_FETCHES)
