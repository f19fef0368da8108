"""What the warehouse forecast when: every version of a city-day's forecast and the runs between which it stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import METRICS

VALUES = (*[m for m in METRICS if m != "weather_code"], "weather_code", "temp_category", "rain_category", "wind_category", "risk_score")
PAIR = ("city_id", "forecast_date")


def versions(open_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """(city_id, forecast_date, valid_from, valid_to, values) after runs loaded `facts` over the rows open before them.

    facts hold one row per run, city and date.  A fact that repeats the one open row of
    its city and date changes nothing; any other closes all that are open and stands
    from its run on.  valid_to is null while a row is open.
    """
    value = F.struct(*VALUES)
    before = open_rows.select(*PAIR, "valid_from", F.lit(None).cast("date").alias("run_date"), value.alias("value"))
    after = facts.select(*PAIR, F.col("run_date").alias("valid_from"), "run_date", value.alias("value"))
    in_order = Window.partitionBy(*PAIR).orderBy(F.col("run_date").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A fact follows one open row unless it is a pair's first run and several rows were open before it.
    several = F.lag("run_date").over(in_order).isNull() & (F.count(F.lit(1)).over(so_far) > 1)
    first = F.count(F.lit(1)).over(so_far) == 0
    opens = F.col("run_date").isNull() | first | several | ~F.lag("value").over(in_order).eqNullSafe(F.col("value"))
    opened = before.unionByName(after).withColumn("opens", opens).where("opens")
    # Rows open before all runs share a null run_date, so each is closed by the first run that opens another.
    later = Window.partitionBy(*PAIR).orderBy(F.coalesce(F.datediff("run_date", F.lit("1970-01-01").cast("date")), F.lit(-(1 << 30)))).rangeBetween(1, Window.unboundedFollowing)
    return opened.withColumn("valid_to", F.min("run_date").over(later)).select(*PAIR, "valid_from", "valid_to", "value.*")


def as_of(history: DataFrame, run_date: str) -> DataFrame:
    """The facts that stood after the run of run_date."""
    day = F.lit(run_date).cast("date")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
