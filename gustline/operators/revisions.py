"""How forecasts of the same city-day change across the runs that forecast them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("city", "forecast_date")


def forecast_revisions(gold: DataFrame) -> DataFrame:
    """Per (city, date): number of runs, first and latest run with their scores,
    the score change and the spread of the daily maximum temperature.

    A group holds at most one row per run, so no group grows with volume.
    """
    return gold.groupBy(*KEY).agg(
        F.count_distinct("run_date").alias("runs"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.min_by("risk_score", "run_date").alias("first_risk"),
        F.max_by("risk_score", "run_date").alias("last_risk"),
        (F.max("temperature_2m_max") - F.min("temperature_2m_max")).alias("tmax_spread"),
    ).withColumn("risk_change", F.col("last_risk") - F.col("first_risk")).select(
        *KEY, "runs", "first_run_date", "last_run_date", "first_risk", "last_risk", "risk_change", "tmax_spread"
    )


def forecast_lead_drift(gold: DataFrame) -> DataFrame:
    """Mean absolute gap to the final (latest-run) forecast, by lead time in days.

    The final values are attached with an unordered window over (city, date), so
    rows and their final forecast meet in one shuffle, without a self-join.
    """
    w = Window.partitionBy(*KEY)
    final = F.max_by(F.struct("temperature_2m_max", "precipitation_sum", "risk_score"), "run_date").over(w)
    rows = gold.select(*KEY, "run_date", "temperature_2m_max", "precipitation_sum", "risk_score").withColumns(
        {"_final": final, "_last_run": F.max("run_date").over(w)}
    )
    earlier = rows.where(F.col("run_date") < F.col("_last_run"))
    f = F.col("_final")
    return earlier.groupBy(F.datediff("forecast_date", "run_date").cast("int").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("temperature_2m_max") - f.getField("temperature_2m_max"))).alias("mean_abs_tmax"),
        F.avg(F.abs(F.col("precipitation_sum") - f.getField("precipitation_sum"))).alias("mean_abs_rain"),
        F.avg(F.abs(F.col("risk_score") - f.getField("risk_score"))).alias("mean_abs_risk"),
    )
