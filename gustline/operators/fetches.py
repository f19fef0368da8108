"""Bronze landing: split landed fetches into payloads and failures.

A fetch that landed twice is repeated whole under the same src_seq, so one row
per src_seq is kept.  That is a hash shuffle on src_seq, a key without skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import fetch_failure_kind

BRONZE_COLUMNS = ("src_seq", "run_date", "fetched_at", "city", "admin_name", "lat", "lng", "daily")


def is_success(http_status="http_status", daily="daily"):
    return F.coalesce((F.col(http_status) == 200) & F.col(daily).isNotNull(), F.lit(False))


def unique_fetches(fetches: DataFrame, columns=None) -> DataFrame:
    """One row per src_seq.

    Repeated landings are whole-row copies, so a plain distinct over the
    projected columns is the same as keeping one row per src_seq; it plans as a
    hash aggregate keyed by the row, where dropDuplicates would carry the long
    payload text through a sort-based first() aggregate.
    """
    df = fetches.select(*columns) if columns else fetches
    return df.distinct()


def extract_bronze(fetches: DataFrame) -> DataFrame:
    """Successful fetches (status 200 with a payload), once per src_seq, with their
    location columns; the payload text is carried unchanged."""
    # Spelled out, not is_success(): plain comparisons are pushed down to the scan.
    ok = fetches.where((F.col("http_status") == 200) & F.col("daily").isNotNull()).select(*BRONZE_COLUMNS)
    return unique_fetches(ok)


def fetch_failures(fetches: DataFrame) -> DataFrame:
    """Failed fetches once per src_seq, with status, error text and a failure kind."""
    failed = fetches.where(~is_success()).select(
        "src_seq", "run_date", "city", "fetched_at", "http_status", "error",
        fetch_failure_kind("http_status", "daily").alias("kind"),
    )
    return unique_fetches(failed)


def fetch_health_by_run(fetches: DataFrame) -> DataFrame:
    """Per run: attempts, successes, failures by kind, cities served and success rate."""
    one = unique_fetches(fetches, ["src_seq", "run_date", "city", "http_status", is_success().alias("ok")])
    ok = F.col("ok")
    st = F.col("http_status")
    return (
        one.groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(ok).alias("succeeded"),
            F.count_if(st.isNull()).alias("timeouts"),
            F.count_if(st == 429).alias("rate_limited"),
            F.count_if((st >= 400) & (st < 500) & (st != 429)).alias("client_errors"),
            F.count_if((st >= 500) & (st < 600)).alias("server_errors"),
            F.count_distinct(F.when(ok, F.col("city"))).alias("cities_ok"),
        )
        .withColumn("success_rate", F.col("succeeded").cast("double") / F.col("attempts").cast("double"))
    )


def fetch_requests(locations: DataFrame) -> DataFrame:
    """The request list of a fetch run: one per listed location, repeats kept.

    A location without coordinates stays in the list, marked invalid, so the
    fetch job can report it instead of dropping it silently.
    """
    return locations.select(
        "city",
        "lat",
        "lng",
        F.coalesce(F.col("admin_name"), F.lit("")).alias("admin_name"),
        (F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("valid"),
    )
