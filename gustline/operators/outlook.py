"""How likely a forecast city-day ends as an alert, learned from how earlier forecasts turned out.

The model is a small table: per lead time and risk band, the share of forecasts whose day
ended as an alert.  Cells with few outcomes lean on their band over all lead times, and
bands with few on the overall share.  Its size depends on lead times and bands alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_POINTS, BANDS = 5, 20
PRIOR_OUTCOMES = 20.0


def _lead() -> Column:
    return F.datediff("forecast_date", "run_date").cast("int")


def _band(threshold: float) -> Column:
    """Bands of five points above and below the alert threshold, so that none holds scores of both sides."""
    band = F.ceil((F.col("risk_score") - F.lit(threshold)) / BAND_POINTS)
    return F.greatest(F.least(band, F.lit(BANDS)), F.lit(-BANDS)).cast("int")


def with_outcome(gold: DataFrame, threshold: float) -> DataFrame:
    """Gold rows with a score, and `outcome`: 1 if the forecast made on the day itself is above the threshold, 0 if not, null if there is none."""
    same_day = F.when(F.col("run_date") == F.col("forecast_date"), (F.col("risk_score") > threshold).cast("int"))
    return gold.where(F.col("risk_score").isNotNull()).withColumn("outcome", F.max(same_day).over(Window.partitionBy("city", "forecast_date")))


def _leaning(share: Column) -> Column:
    """The share of alerts among a cell's outcomes, drawn towards `share` as if twenty outcomes more had shown it."""
    return (F.col("alerts") + PRIOR_OUTCOMES * share) / (F.col("outcomes") + PRIOR_OUTCOMES)


def learn_outlook(gold: DataFrame, cutoff: dt.date, threshold: float) -> DataFrame:
    """(lead_days, band, outcomes, alerts, probability, cutoff, threshold), from runs and outcomes up to the cutoff.

    Rows without lead_days stand for lead times that were never seen; they cover every band.
    Without any outcome their probability is null.
    """
    past = gold.where((F.col("run_date") <= F.lit(cutoff)) & (F.col("forecast_date") <= F.lit(cutoff)))
    past = with_outcome(past, threshold).where("forecast_date > run_date and outcome is not null")
    cells = past.groupBy(_lead().alias("lead_days"), _band(threshold).alias("band")).agg(
        F.count(F.lit(1)).alias("outcomes"), F.sum("outcome").alias("alerts"))
    every = gold.sparkSession.range(-BANDS, BANDS + 1).select(F.col("id").cast("int").alias("band"))
    seen = cells.groupBy("band").agg(F.sum("outcomes").alias("outcomes"), F.sum("alerts").alias("alerts"))
    bands = every.join(seen, "band", "left").fillna(0, ["outcomes", "alerts"])
    # One partition for the overall share: there are 41 bands, however many forecasts.
    whole = Window.partitionBy(F.lit(0))
    overall = F.try_divide(F.sum("alerts").over(whole), F.sum("outcomes").over(whole))
    bands = bands.withColumn("probability", _leaning(overall))
    cells = cells.join(bands.select("band", F.col("probability").alias("of_band")), "band").withColumn("probability", _leaning(F.col("of_band")))
    columns = ("band", "outcomes", "alerts", "probability")
    return cells.select("lead_days", *columns).unionByName(bands.select(F.lit(None).cast("int").alias("lead_days"), *columns)).withColumns(
        {"cutoff": F.lit(cutoff), "threshold": F.lit(float(threshold))})


def alert_outlook(gold: DataFrame, model: DataFrame) -> DataFrame:
    """(run_date, city, forecast_date, lead_days, risk_score, probability) for each forecast of a coming day by runs after the model's cutoff."""
    learned = model.select("cutoff", "threshold").first()
    coming = gold.where((F.col("run_date") > F.lit(learned.cutoff)) & (F.col("forecast_date") > F.col("run_date")) & F.col("risk_score").isNotNull())
    coming = coming.select("run_date", "city", "forecast_date", _lead().alias("lead_days"), "risk_score", _band(learned.threshold).alias("band"))
    cells = model.where("lead_days is not null").select("lead_days", "band", F.col("probability").alias("of_cell"))
    bands = model.where("lead_days is null").select("band", F.col("probability").alias("of_band"))
    return coming.join(F.broadcast(cells), ["lead_days", "band"], "left").join(F.broadcast(bands), "band", "left").select(
        "run_date", "city", "forecast_date", "lead_days", "risk_score", F.coalesce("of_cell", "of_band").alias("probability"))


def outlook_errors(outlook: DataFrame, gold: DataFrame, threshold: float) -> DataFrame:
    """Per lead time, the mean squared error of the probabilities and that of taking each forecast at its word."""
    outcomes = with_outcome(gold, threshold).where("run_date = forecast_date").select("city", "forecast_date", "outcome")
    plain = (F.col("risk_score") > threshold).cast("int")
    return outlook.join(outcomes, ["city", "forecast_date"]).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.pow(F.col("probability") - F.col("outcome"), 2)).alias("error"),
        F.avg(F.pow(plain - F.col("outcome"), 2)).alias("plain_error"))
