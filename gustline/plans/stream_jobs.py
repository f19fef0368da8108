"""Named streaming jobs: each streams the landed fetch table of a folder into its
sinks under a fresh folder in the shared checkpoint folder, then returns the
sink's final contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline import schemas
from gustline.session import new_work_dir
from gustline.streaming import fetch_streams as S


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/forecast_fetches*.parquet"


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-bronze")
    S.ingest_bronze(S.fetch_stream(spark, _source(folder)), f"{work}/bronze", f"{work}/failures", f"{work}/_checkpoints")
    return S.read_bronze(spark, f"{work}/bronze")


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-health")
    S.fetch_health(S.fetch_stream(spark, _source(folder)), f"{work}/health_log", f"{work}/_checkpoint")
    return S.read_fetch_health(spark, f"{work}/health_log")


def stream_latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-latest")
    S.latest_forecast(S.fetch_stream(spark, _source(folder)), f"{work}/latest_log", f"{work}/_checkpoint")
    return S.read_latest_forecast(spark, f"{work}/latest_log")


def stream_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold kept current by the stream (silver beside it)."""
    work = new_work_dir(spark, "stream-layers")
    S.refresh_layers(S.fetch_stream(spark, _source(folder)), f"{work}/landed", f"{work}/silver", f"{work}/gold",
                     f"{work}/_checkpoint")
    return spark.read.schema(schemas.GOLD).parquet(f"{work}/gold").select(*schemas.GOLD.fieldNames())


def stream_alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every move of a city-day's newest forecast into another risk band."""
    work = new_work_dir(spark, "stream-alerts")
    S.alert_changes(S.fetch_stream(spark, _source(folder)), f"{work}/changes", f"{work}/_checkpoint")
    return spark.read.schema(S.ALERT_CHANGE).parquet(f"{work}/changes")
