"""Streaming ingestion and live views of forecast fetches.

Every job reads fetches as a file stream, keeps its state in a checkpoint under
the caller's folder, and runs with an available-now trigger (one call drains
what has landed, then stops; calling again resumes from the checkpoint).

* ingest_bronze: successful fetches once per src_seq, into a Parquet file sink
  partitioned by run_date; failures go to a side sink.  Repeated landings are
  removed by streaming deduplication on src_seq with no watermark, so a copy or
  a late row is handled however late it lands; the file sink's commit log makes
  the output exactly-once across restarts.
* fetch_health: hourly windows of fetched_at with outcome counts, each src_seq
  counted once; emitted in update mode as running totals, so the newest total of
  a window is its value.
* latest_forecast: per (city, forecast_date) the entry of the newest fetch, as a
  streaming max_by aggregation (repeats can't change a maximum).
* alert_changes: a row whenever the newest forecast of a city and date moves into
  another risk band, from a stored table that remembers the last one.
* refresh_layers: after each micro-batch, recompute silver and gold of the runs
  it touched from everything landed so far, replacing those runs' partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline import schemas
from gustline.config import METRICS
from gustline.operators.fetches import BRONZE_COLUMNS, is_success
from gustline.functions.bands import fetch_failure_kind, risk_band, risk_score
from gustline.operators.payloads import explode_parsed, parse_payloads
from gustline.operators.quality import row_rule_passes
from gustline.plans.loads import LoadLog, new_load, read_loads, write_load
from gustline.session import cut_lineage


def fetch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed fetch files (a folder or a glob) as a stream under the declared schema."""
    reader = spark.readStream.schema(schemas.FORECAST_FETCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_bronze(stream: DataFrame, bronze_path: str, failures_path: str, checkpoint: str) -> None:
    """Land successful fetches (once per src_seq) and failed fetches apart."""
    unique = stream.dropDuplicates(["src_seq"])
    ok = unique.where(is_success()).select(*BRONZE_COLUMNS)
    failed = unique.where(~is_success()).select(
        "src_seq", "run_date", "city", "fetched_at", "http_status", "error",
        fetch_failure_kind("http_status", "daily").alias("kind"),
    )
    queries = [
        ok.writeStream.format("parquet").partitionBy("run_date").option("path", bronze_path)
        .option("checkpointLocation", f"{checkpoint}/bronze").trigger(availableNow=True).start(),
        failed.writeStream.format("parquet").partitionBy("run_date").option("path", failures_path)
        .option("checkpointLocation", f"{checkpoint}/failures").trigger(availableNow=True).start(),
    ]
    for q in queries:
        _run(q)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE).parquet(bronze_path).select(*schemas.BRONZE.fieldNames())


def fetch_health(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Hourly outcome counts; each micro-batch appends the running totals of the
    windows it changed, tagged with the batch id."""
    unique = stream.dropDuplicates(["src_seq"])
    st = F.col("http_status")
    counts = unique.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_success()).alias("succeeded"),
        F.count_if(st.isNull()).alias("timeouts"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"), "attempts", "succeeded", "timeouts",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        out.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    _run(
        counts.writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def read_fetch_health(spark: SparkSession, log_path: str) -> DataFrame:
    """The newest running total of each hour window."""
    log = spark.read.schema(
        "window_start timestamp_ntz, attempts long, succeeded long, timeouts long, batch_id long"
    ).parquet(log_path)
    newest = F.max_by(F.struct("attempts", "succeeded", "timeouts"), "batch_id")
    return log.groupBy("window_start").agg(newest.alias("t")).select(
        "window_start",
        F.col("t.attempts").alias("attempts"),
        F.col("t.succeeded").alias("succeeded"),
        F.col("t.timeouts").alias("timeouts"),
        (F.col("t.attempts") - F.col("t.succeeded") - F.col("t.timeouts")).alias("failed_other"),
    )


LATEST_VALUES = ("run_date", "fetched_at", "src_seq", *METRICS)


def latest_forecast(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Newest entry per (city, forecast_date): greatest fetched_at, then greater
    src_seq, then smaller list position.  State per key lives in the checkpoint;
    each batch appends the keys it changed to a log partitioned by forecast_date."""
    rows = explode_parsed(parse_payloads(stream.where(is_success()).select(*BRONZE_COLUMNS)))
    rows = rows.where(F.col("forecast_date").isNotNull())
    order = F.struct("fetched_at", "src_seq", (-F.col("pos")).alias("neg_pos"))
    best = rows.groupBy("city", "forecast_date").agg(
        F.max_by(F.struct(*LATEST_VALUES), order).alias("v"), F.max(order).alias("o")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("city", "forecast_date", "v", "o").hint("rebalance", "forecast_date")
        out.write.mode("append").partitionBy("forecast_date").parquet(log_path)

    _run(
        best.writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def read_latest_forecast(spark: SparkSession, log_path: str) -> DataFrame:
    """Resolve the log: the best entry per key (appends of a replayed batch repeat
    values, which a maximum absorbs)."""
    log = spark.read.parquet(log_path)
    best = log.groupBy("city", "forecast_date").agg(F.max_by("v", "o").alias("v"))
    return best.select("city", "forecast_date", *[F.col("v").getField(c).alias(c) for c in LATEST_VALUES])


ALERT_CHANGE = ("city string, forecast_date date, src_seq long, fetched_at timestamp_ntz, "
                "old_band string, new_band string, risk_score double")


CHANGE_COLUMNS = ("city", "forecast_date", "src_seq", "fetched_at", "old_band", "new_band", "risk_score")
BAND_STATE = StructType()
for _name, _type in zip((*CHANGE_COLUMNS, "newest", "changed", "last"),
                        ("string", "date", "long", "timestamp_ntz", "string", "string", "double", "timestamp_ntz", "boolean", "boolean")):
    BAND_STATE.add(_name, _type)


def _judged(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Of each city and date, the rows that change its band and the last row, with the newest fetch taken until then.

    rows: city, forecast_date, src_seq, pos, fetched_at, risk_score; known: the last rows of earlier batches.
    """
    before = known.select("city", "forecast_date", "src_seq", F.lit(-1).alias("pos"), F.col("newest").alias("fetched_at"),
                          "risk_score", F.col("new_band").alias("band"), F.lit(True).alias("known"))
    every = before.unionByName(rows.select("*", risk_band("risk_score").alias("band"), F.lit(False).alias("known")))
    in_order = Window.partitionBy("city", "forecast_date").orderBy(F.col("known").desc(), "src_seq", "pos")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # What landed again, or is a later entry of the same payload, is not new.
    fresh = every.withColumn("fresh", F.coalesce(F.col("src_seq") > F.max("src_seq").over(earlier), F.lit(True)))
    fresh = fresh.withColumn("newest", F.max(F.when(F.col("fresh"), F.col("fetched_at"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    taken = F.when(F.col("fresh") & (F.col("fetched_at") == F.col("newest")), F.struct("band"))
    banded = fresh.withColumn("taken", taken).withColumns({
        "old": F.last("taken", True).over(earlier), "now": F.last("taken", True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        "seen": F.max("src_seq").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), "last": F.lead("known").over(in_order).isNull()})
    old_band = F.when(F.col("old").isNull(), "low").otherwise(F.col("old.band"))
    changed = ~F.col("known") & F.col("taken").isNotNull() & ~F.col("band").eqNullSafe(old_band)
    return banded.select("city", "forecast_date", F.col("seen").alias("src_seq"), "fetched_at", old_band.alias("old_band"), F.col("now.band").alias("new_band"),
                         "risk_score", "newest", changed.alias("changed"), "last").where("changed OR last")


def alert_changes(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append a row to out_path for each change of band.  Fetches must arrive in src_seq order.

    Entries that break a quality rule don't count.  The last band of every city and date
    is kept beside the checkpoint; a batch reads and replaces those of its own dates.
    Each change is delivered once, across restarts too: a batch that was stopped is done
    again, without the changes that it had delivered.
    """
    spark, bands = stream.sparkSession, f"{checkpoint}/bands"
    log, key = LoadLog(spark, bands), ["city", "forecast_date", "src_seq"]
    restarted = bool(log.names(out_path))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        nonlocal restarted
        version, state = log.read()
        if state.get("batch", -1) >= batch_id:
            return
        rows = explode_parsed(parse_payloads(batch.where(is_success()).select(*BRONZE_COLUMNS)))
        sound = rows.where(reduce(lambda a, b: a & b, row_rule_passes().values())).select(
            "city", "forecast_date", "src_seq", "pos", "fetched_at",
            risk_score("precipitation_sum", "wind_speed_10m_max", "temperature_2m_max", "temperature_2m_min").alias("risk_score"))
        dates, touched = state.get("dates", {}), {}
        if dates:
            sound = cut_lineage(sound, "scored-entries")
            touched = {str(r.forecast_date) for r in sound.select("forecast_date").distinct().collect()}
        known = read_loads(spark, bands, BAND_STATE, "forecast_date", {d: load for d, load in dates.items() if d in touched}).where("last")
        load = new_load()
        filled = write_load(log, _judged(sound, known), bands, load, "forecast_date")
        changes = read_loads(spark, bands, BAND_STATE, "forecast_date", dict.fromkeys(filled, load)).where("changed").select(*CHANGE_COLUMNS)
        if restarted:
            changes = changes.join(spark.read.schema(ALERT_CHANGE).parquet(out_path).select(*key), key, "left_anti").select(*CHANGE_COLUMNS)
        changes.write.mode("append").parquet(out_path)
        log.append(version, {"batch": batch_id, "dates": {**dates, **dict.fromkeys(filled, load)}})
        restarted = False

    _run(stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def refresh_layers(stream: DataFrame, landed_path: str, silver_path: str, gold_path: str, checkpoint: str) -> None:
    """Keep silver and gold current: land each micro-batch, then rebuild the layers
    of the runs it touched from all rows landed for those runs."""
    from gustline.plans.layers import Layers
    from gustline.sources.layers_io import write_runs

    unique = stream.dropDuplicates(["src_seq"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed_path}/batch_id={batch_id}")
        spark = batch.sparkSession
        runs = spark.read.parquet(f"{landed_path}/batch_id={batch_id}").select("run_date").distinct()
        landed = spark.read.schema(schemas.FORECAST_FETCHES).parquet(landed_path).select(
            *schemas.FORECAST_FETCHES.fieldNames()
        )
        touched = landed.join(F.broadcast(runs), "run_date", "left_semi")
        L = Layers(touched)
        write_runs(L.silver, silver_path)
        write_runs(L.gold, gold_path)

    _run(
        unique.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
