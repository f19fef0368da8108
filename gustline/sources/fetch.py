"""Distributed forecast fetching: one HTTP request per listed location.

The request list is spread over `partitions` tasks, each making its requests
one by one; the partition count bounds the concurrent load on the
forecast service.  Every request has a timeout, and any failure (connection,
timeout, HTTP status, undecodable body) is recorded on that location's row
instead of failing the task, so one bad location never stops the batch.

The transport is injectable: a callable (url, params, timeout) -> (status, text)
that raises on connection errors and timeouts.  Because Spark may retry a task,
a location can be requested more than once; write the result once (to bronze)
before using it so later actions don't request again.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline import config as C

Transport = Callable[[str, dict, float], tuple[int, str]]

FETCH_RESULT_SCHEMA = (
    "src_seq long, run_date date, fetched_at timestamp_ntz, city string, admin_name string, lat double, lng double, "
    "http_status int, error string, latitude double, longitude double, elevation double, generationtime_ms double, "
    "utc_offset_seconds int, timezone string, timezone_abbreviation string, daily_units string, daily string"
)


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP GET with list parameters joined by commas."""
    query = urllib.parse.urlencode({k: ",".join(v) if isinstance(v, (list, tuple)) else v for k, v in params.items()})
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def _fetch_partition(batches: Iterator[pd.DataFrame], transport: Transport, url: str, metrics, timeout: float,
                     run_date) -> Iterator[pd.DataFrame]:
    header = ("latitude", "longitude", "elevation", "generationtime_ms", "utc_offset_seconds", "timezone",
              "timezone_abbreviation")
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            row = {"src_seq": r.src_seq, "run_date": run_date, "city": r.city, "admin_name": r.admin_name,
                   "lat": r.lat, "lng": r.lng, "fetched_at": dt.datetime.now(),
                   "http_status": None, "error": None, "daily_units": None, "daily": None}
            row.update({h: None for h in header})
            if pd.isna(r.lat) or pd.isna(r.lng):
                row.update(http_status=400, error="location has no coordinates")
                out.append(row)
                continue
            params = {"latitude": r.lat, "longitude": r.lng, "daily": list(metrics), "timezone": "auto"}
            try:
                status, text = transport(url, params, timeout)
                row["http_status"] = int(status)
                if status != 200:
                    row["error"] = f"HTTP {status}: {text}"
                else:
                    body = json.loads(text)
                    row["daily"] = json.dumps(body.get("daily")) if body.get("daily") is not None else None
                    row["daily_units"] = json.dumps(body.get("daily_units")) if body.get("daily_units") else None
                    for h in header:
                        row[h] = body.get(h)
            except Exception as e:  # a failed request is recorded, never raised
                row["error"] = f"{type(e).__name__}: {e}"
            out.append(row)
        yield pd.DataFrame(out, columns=[f.split(" ")[0] for f in FETCH_RESULT_SCHEMA.split(", ")])


def fetch_forecasts(requests: DataFrame, run_date, first_seq: int, transport: Transport = urllib_transport, partitions: int = 8,
                    url: str = C.FORECAST_URL, metrics=C.METRICS, timeout: float = C.FETCH_TIMEOUT_S) -> DataFrame:
    """Fetch a forecast for every row of a request list (city, lat, lng, admin_name).

    Each request row gets a src_seq, its landing order, before the work is spread, so
    the result can be deduplicated and ordered downstream.  first_seq is the lowest to
    give: pass one above the highest landed, as src_seq tells fetches of all runs apart.
    """
    numbered = requests.select("city", "lat", "lng", F.coalesce("admin_name", F.lit("")).alias("admin_name")).withColumn(
        "src_seq", F.monotonically_increasing_id() + F.lit(first_seq)
    )
    rd = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return numbered.repartition(partitions).mapInPandas(
        lambda it: _fetch_partition(it, transport, url, metrics, timeout, rd), FETCH_RESULT_SCHEMA
    )
