"""Named jobs of the fetch -> bronze -> silver -> gold pipeline.

Each takes (spark, folder) where the folder holds the landed tables, and returns
a DataFrame.  Jobs that own a layer write it, per run, to a fresh folder under
the cluster's shared checkpoint folder, and return it read back from there: the
written table is the job's product and cuts the lineage for whatever reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gustline import schemas
from gustline.operators import fetches as FX
from gustline.operators.locations import namesake_cities as _namesakes
from gustline.operators.payloads import explode_parsed
from gustline.operators.outlook import alert_outlook as score_outlook
from gustline.operators.outlook import learn_outlook, outlook_errors
from gustline.operators.revisions import forecast_lead_drift as _lead_drift
from gustline.operators.revisions import forecast_revisions as _revisions
from gustline.plans.layers import Layers
from gustline.plans.loads import RunLayers
from gustline.plans.refresh import first_of_latest_run
from gustline.plans.refresh import refresh_layers as update_layers
from gustline.session import cut_lineage, new_work_dir
from gustline.sources.layers_io import read_runs, write_runs
from gustline.sources.tables import read_fetches, read_locations

EXPLODED_COLUMNS = ("src_seq", "run_date", "city", "admin_name", "lat", "lng", "pos", "forecast_date",
                    *schemas.SILVER.fieldNames()[6:])


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers(read_fetches(spark, folder))


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per-location request list of a fetch run, invalid coordinates flagged."""
    return FX.fetch_requests(read_locations(spark, folder))


def extract_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land successful fetches as bronze, per run, failures written apart."""
    L = layers(spark, folder)
    work = new_work_dir(spark, "bronze")
    write_runs(L.bronze, f"{work}/bronze")
    write_runs(FX.fetch_failures(L.fetches), f"{work}/failures")
    return read_runs(spark, f"{work}/bronze", schemas.BRONZE)


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    return FX.fetch_failures(read_fetches(spark, folder))


def fetch_health_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return FX.fetch_health_by_run(read_fetches(spark, folder))


def explode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per payload list position of every well-formed payload."""
    return explode_parsed(layers(spark, folder).parsed).select(*EXPLODED_COLUMNS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).report


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).gate


def quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows of every run; the rows of refused runs are also written."""
    L = layers(spark, folder)
    refused = L.gate.where(F.col("status") == "refused").select("run_date")
    work = new_work_dir(spark, "quarantine")
    write_runs(L.violations.join(F.broadcast(refused), "run_date", "left_semi"), f"{work}/quarantine")
    return L.violations


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the accepted runs, written per run and read back."""
    L = layers(spark, folder)
    work = new_work_dir(spark, "silver")
    write_runs(L.silver, f"{work}/silver")
    return read_runs(spark, f"{work}/silver", schemas.SILVER)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of the accepted runs, written per run and read back."""
    L = layers(spark, folder)
    work = new_work_dir(spark, "gold")
    write_runs(L.gold, f"{work}/gold")
    return read_runs(spark, f"{work}/gold", schemas.GOLD)


def namesake_cities(spark: SparkSession, folder: str) -> DataFrame:
    return _namesakes(read_locations(spark, folder))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return _revisions(layers(spark, folder).gold)


def forecast_lead_drift(spark: SparkSession, folder: str) -> DataFrame:
    return _lead_drift(layers(spark, folder).gold)


def alert_outlook(spark: SparkSession, folder: str, threshold: float = 20, cutoff: dt.date | None = None, model: str | None = None) -> DataFrame:
    """The chance that each coming city-day ends as an alert, so that deliveries can be planned before the forecast is sure.

    Learns from runs up to `cutoff` (default: two weeks before the latest run) and stores
    what it learned, or scores with the stored `model` of an earlier call, whose cutoff and
    threshold then hold.  The error per lead time is written beside the outlook.
    """
    fetches = read_fetches(spark, folder)
    gold = cut_lineage(Layers(fetches).gold.select("run_date", "city", "forecast_date", "risk_score"), "scored-forecasts")
    work = new_work_dir(spark, "alert-outlook")
    if model is None:
        if cutoff is None:
            cutoff = (fetches.agg(F.max("run_date")).first()[0] or dt.date.max) - dt.timedelta(days=14)
        model = f"{work}/model"
        learn_outlook(gold, cutoff, threshold).coalesce(1).write.parquet(model)
    learned = spark.read.parquet(model)
    score_outlook(gold, learned).write.parquet(f"{work}/outlook")
    outlook = spark.read.parquet(f"{work}/outlook")
    outlook_errors(outlook, gold, learned.first().threshold).write.parquet(f"{work}/errors")
    return outlook


def bronze_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze written as quoted UTF-8 CSV (replacing earlier files) and read back
    by column name under the bronze schema."""
    from gustline.sources.layers_io import read_csv, write_csv

    path = f"{new_work_dir(spark, 'bronze-csv')}/bronze"
    write_csv(layers(spark, folder).bronze, path)
    return read_csv(spark, path, schemas.BRONZE).select(*schemas.BRONZE.fieldNames())


def silver_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of accepted runs written as CSV per run (dates as YYYY-MM-DD) and read
    back under the silver schema."""
    from gustline.sources.layers_io import CSV_OPTIONS

    path = f"{new_work_dir(spark, 'silver-csv')}/silver"
    write_runs_csv = (
        layers(spark, folder).silver.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("run_date")
    )
    write_runs_csv.csv(path)
    return (
        spark.read.options(**CSV_OPTIONS).schema(schemas.SILVER).csv(path).select(*schemas.SILVER.fieldNames())
    )


def refresh_layers(spark: SparkSession, folder: str, since: int | None = None) -> DataFrame:
    """Store the layers of all that landed before `since` (default: the latest run's first fetch), bring them
    up to date with the rest, and tell of each run rewritten what its layers hold."""
    fetches = read_fetches(spark, folder)
    since = first_of_latest_run(fetches) if since is None else since
    layers = RunLayers(spark, new_work_dir(spark, "layers"))
    update_layers(fetches.where(F.col("src_seq") < since), layers)
    before = {r: i["status"] for r, i in layers.runs().items()}
    changed = update_layers(fetches, layers)
    after = layers.runs()
    out = spark.createDataFrame([(dt.date.fromisoformat(r), before.get(r), after[r]["status"]) for r in changed],
                                "run_date date, status_before string, status_after string")
    held = {"bronze": "bronze", "failures": "failed", "silver": "silver", "gold": "gold", "quarantine": "quarantined"}
    for layer, name in held.items():
        rows = layers.read(layer, StructType([StructField("run_date", DateType())])).groupBy("run_date").agg(F.count(F.lit(1)).alias(name))
        out = out.join(rows, "run_date", "left")
    return out.select("run_date", "status_before", "status_after", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in held.values()])
