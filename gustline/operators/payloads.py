"""Payload parsing and explosion: bronze text -> one typed row per list position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import METRICS, TIME_KEY
from gustline.functions.payload import parse_daily, payload_ok, to_date_strict, to_number

PARSED = "_payload"
OK = "_payload_ok"
LEN = "_n"
DATES = "_dates"


def parse_payloads(bronze: DataFrame, metrics=METRICS) -> DataFrame:
    """Add the parsed payload struct, whether it is well-formed, its list length and its dates, null where one is missing.

    Parsing is a narrow projection: no shuffle, evaluated inside the scan stage.
    """
    parsed = bronze.withColumn(PARSED, parse_daily(F.col("daily"), metrics))
    lists = [F.col(PARSED).getField(k) for k in (TIME_KEY, *metrics)]
    n = F.greatest(*[F.size(c) for c in lists])
    missing = F.array_repeat(F.lit(None).cast("date"), n)
    dates = F.coalesce(F.transform(lists[0], lambda s: to_date_strict(s)), missing)
    return parsed.withColumn(OK, payload_ok(F.col(PARSED), metrics)).withColumn(LEN, n).withColumn(DATES, dates)


def positions(n) -> F.Column:
    """0..n-1, or [0] for empty lists so an empty payload still yields one row."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array(F.lit(0)))


def explode_parsed(parsed: DataFrame, keep=("src_seq", "run_date", "fetched_at", "city", "admin_name", "lat", "lng"),
                   metrics=METRICS) -> DataFrame:
    """Well-formed payload rows -> one row per (src_seq, pos), values typed.

    Dates must be valid yyyy-MM-dd text; metrics become doubles, with null, NaN
    and non-numbers as NULL.  Pure projection + generate, no shuffle.
    """
    p = F.col(PARSED)
    exploded = parsed.where(F.col(OK)).select(*keep, PARSED, F.explode(positions(F.col(LEN))).alias("pos"))
    idx = F.col("pos") + 1
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        to_date_strict(F.try_element_at(p.getField(TIME_KEY), idx)).alias("forecast_date"),
        *[to_number(F.try_element_at(p.getField(m), idx)).alias(m) for m in metrics],
    )


def explode_payloads(bronze: DataFrame, metrics=METRICS) -> DataFrame:
    """Parse every well-formed payload of bronze into typed rows (malformed ones drop
    out here; the quality report counts them)."""
    return explode_parsed(parse_payloads(bronze, metrics), metrics=metrics)
