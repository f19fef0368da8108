"""Every dashboard page at once: one per region, and one for all of them.

Each row of the report view counts on two pages.  One aggregation by page and city
serves the headline figures and all rankings; rankings keep only their first k rows
of a page in each task before these meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline import config as C
from gustline.functions.bands import risk_band
from gustline.operators.reports import VIEW_COLUMNS, exact_mean, exact_sum, filter_view

ALL_REGIONS = "All Regions"
KPIS = ("cities", "max_risk", "max_temperature", "max_precipitation")
RANKED = {"hottest": "max_temperature", "rainiest": "total_precipitation", "riskiest": "mean_risk"}


def page_names(view: DataFrame) -> DataFrame:
    """The pages there are; a region called as the page of all regions gets none of its own."""
    own = view.select(F.col("region").alias("page")).filter(F.col("page") != ALL_REGIONS).distinct()
    return own.unionByName(view.sparkSession.createDataFrame([(ALL_REGIONS,)], "page string"))


def page_rows(view: DataFrame, min_risk: float = 0) -> DataFrame:
    """The rows of each page, with its name."""
    own = F.when(F.col("region") != ALL_REGIONS, F.col("region"))
    pages = F.array_compact(F.array(F.lit(ALL_REGIONS), own))
    return filter_view(view, min_risk=min_risk).select(F.explode(pages).alias("page"), *VIEW_COLUMNS)


def page_figures(pages: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """(page, section, position, label, value): headline figures and the first k of each ranking."""
    by_city = rows.groupBy("page", "city").agg(
        F.max("risk_score").alias("max_risk"), F.max("temperature_2m_max").alias("max_temperature"), F.max("precipitation_sum").alias("max_precipitation"),
        F.coalesce(exact_sum("precipitation_sum"), F.lit(0.0)).alias("total_precipitation"), exact_mean("risk_score").alias("mean_risk"))
    heads = by_city.groupBy("page").agg(F.count("city").alias("cities"), *[F.max(c).alias(c) for c in KPIS[1:]])
    heads = pages.join(heads, "page", "left").withColumn("cities", F.coalesce("cities", F.lit(0)))
    figures = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for i, c in enumerate(KPIS, 1)]
    parts = [heads.select("page", F.lit("kpi").alias("section"), F.explode(F.array(*figures)).alias("f")).select("page", "section", "f.*")]
    for section, figure in RANKED.items():
        first = Window.partitionBy("page").orderBy(F.col(figure).desc_nulls_last(), "city")
        ranked = by_city.filter(F.col(figure).isNotNull()) if section == "riskiest" else by_city
        parts.append(ranked.withColumn("position", F.row_number().over(first)).filter(F.col("position") <= k).select(
            "page", F.lit(section).alias("section"), "position", F.col("city").alias("label"), F.col(figure).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def page_parts(rows: DataFrame, threshold: float = C.ALERT_THRESHOLD) -> dict[str, DataFrame]:
    """What else each page shows, by its name: map points, alerts, city names, every city's trend and all records."""
    alerts = rows.filter(F.col("risk_score") > float(threshold))
    return {
        "map_points": rows.select("page", "city", "lat", "lng").distinct(),
        "risk_alerts": alerts.select("page", "city", "region", "forecast_date", "risk_score", "temp_category", "wind_category", "rain_category",
                                     risk_band("risk_score").alias("band")),
        "list_cities": rows.select("page", "city").distinct(),
        "city_trend": rows.select("page", "city", "forecast_date", "temperature_2m_min", "temperature_2m_max", "precipitation_sum",
                                  "wind_speed_10m_max", "risk_score"),
        "all_records": rows,
    }
