"""Scans of the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan <folder>/<name>.parquet with its declared schema (no inference).

    Selecting columns and filtering afterwards prunes the scan and pushes the
    filter into the Parquet reader.
    """
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_fetches")


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def read_warehouse(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored (admin_region, city, weather_detail) tables."""
    return (
        read_table(spark, folder, "admin_region"),
        read_table(spark, folder, "city"),
        read_table(spark, folder, "weather_detail"),
    )
