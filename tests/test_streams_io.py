"""Streams over several landed files (repeats, late rows), CSV round trips and the
distributed fetch with a fake transport."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fetch_rows import fetch_row, fetches, payload
from gustline import schemas
from gustline.operators.fetches import extract_bronze
from gustline.plans.layers import Layers
from gustline.sources.fetch import fetch_forecasts
from gustline.streaming import fetch_streams as S


def _landing(spark, tmp_dir):
    """Three landed files: the second repeats a row of the first; the third holds
    a row fetched two days earlier (late)."""
    a = fetch_row(1, "A", payload(["2026-03-01", "2026-03-02"], [10.0, 11.0]), run_date="2026-03-01")
    b = fetch_row(2, "B", payload(["2026-03-01", "2026-03-02"], [5.0, 6.0]), run_date="2026-03-01")
    newer = fetch_row(3, "A", payload(["2026-03-02", "2026-03-03"], [20.0, 21.0]), run_date="2026-03-02")
    late = fetch_row(4, "A", payload(["2026-03-02"], [99.0]), run_date="2026-02-28",
                     fetched_at=dt.datetime(2026, 2, 28, 6, 0))
    failed = fetch_row(5, "C", None, status=None)
    files = [[a, b, failed], [b, newer], [late, a]]
    for i, rows in enumerate(files):
        fetches(spark, rows).coalesce(1).write.parquet(f"{tmp_dir}/landing/part{i}")
    everything = fetches(spark, [r for rows in files for r in rows])
    return f"{tmp_dir}/landing/*", everything


def test_stream_ingest_is_exactly_once(spark, tmp_dir):
    src, everything = _landing(spark, tmp_dir)
    stream = S.fetch_stream(spark, src, max_files_per_trigger=1)
    S.ingest_bronze(stream, f"{tmp_dir}/bronze", f"{tmp_dir}/failures", f"{tmp_dir}/ck")
    got = sorted(map(tuple, S.read_bronze(spark, f"{tmp_dir}/bronze").collect()))
    assert got == sorted(map(tuple, extract_bronze(everything).collect()))
    # a restart with nothing new adds nothing
    S.ingest_bronze(S.fetch_stream(spark, src), f"{tmp_dir}/bronze", f"{tmp_dir}/failures", f"{tmp_dir}/ck")
    assert S.read_bronze(spark, f"{tmp_dir}/bronze").count() == len(got) == 4


def test_stream_latest_forecast_ignores_older_late_fetch(spark, tmp_dir):
    src, _ = _landing(spark, tmp_dir)
    S.latest_forecast(S.fetch_stream(spark, src, max_files_per_trigger=1), f"{tmp_dir}/log", f"{tmp_dir}/ck")
    got = {(r.city, r.forecast_date.isoformat()): (r.src_seq, r.temperature_2m_max)
           for r in S.read_latest_forecast(spark, f"{tmp_dir}/log").collect()}
    assert got[("A", "2026-03-02")] == (3, 20.0)
    assert got[("A", "2026-03-01")] == (1, 10.0)
    assert got[("B", "2026-03-02")] == (2, 6.0)


def test_stream_fetch_health_counts_each_fetch_once(spark, tmp_dir):
    src, everything = _landing(spark, tmp_dir)
    S.fetch_health(S.fetch_stream(spark, src, max_files_per_trigger=1), f"{tmp_dir}/health", f"{tmp_dir}/ck")
    got = {r.window_start: (r.attempts, r.succeeded, r.timeouts, r.failed_other)
           for r in S.read_fetch_health(spark, f"{tmp_dir}/health").collect()}
    assert sum(v[0] for v in got.values()) == 5
    assert got[dt.datetime(2026, 2, 28, 6, 0)] == (1, 1, 0, 0)
    assert sum(v[2] for v in got.values()) == 1


def test_stream_silver_matches_batch(spark, tmp_dir):
    src, everything = _landing(spark, tmp_dir)
    S.refresh_layers(S.fetch_stream(spark, src, max_files_per_trigger=1), f"{tmp_dir}/landed", f"{tmp_dir}/silver",
                     f"{tmp_dir}/gold", f"{tmp_dir}/ck")
    got = spark.read.schema(schemas.GOLD).parquet(f"{tmp_dir}/gold").select(*schemas.SILVER.fieldNames())
    expected = Layers(everything, materialise=False).silver
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_fetch_isolates_failures(spark):
    def fake_transport(url, params, timeout):
        # made-up service: fails for one location, times out for another
        if params["latitude"] == 1.0:
            return 500, "server error"
        if params["latitude"] == 2.0:
            raise TimeoutError("timed out")
        body = {"latitude": params["latitude"], "daily": {"time": ["2026-03-01"], "temperature_2m_max": [20.0]}}
        return 200, json.dumps(body)

    requests = spark.createDataFrame(
        [("A", 1.0, 1.0, "R"), ("B", 2.0, 2.0, "R"), ("C", 3.0, 3.0, None), ("D", None, None, "R")],
        "city string, lat double, lng double, admin_name string")
    got = {r.city: r for r in fetch_forecasts(requests, "2026-03-01", 100, transport=fake_transport, partitions=2).collect()}
    assert got["A"].http_status == 500 and got["A"].daily is None
    assert got["B"].http_status is None and "Timeout" in got["B"].error
    assert got["C"].http_status == 200 and json.loads(got["C"].daily)["temperature_2m_max"] == [20.0]
    assert got["C"].admin_name == ""
    assert got["D"].http_status == 400
    assert len({r.src_seq for r in got.values()}) == 4


def test_alert_changes_do_not_depend_on_batches_or_restarts(spark, small, tmp_dir):
    from gustline.functions.bands import risk_band, risk_score
    from gustline.operators.payloads import explode_payloads
    from gustline.operators.quality import row_rule_passes
    from gustline.session import cut_lineage
    from gustline.sources.tables import read_fetches

    landed = read_fetches(spark, small)
    ends = [0, *landed.agg(F.expr("percentile_approx(src_seq, array(0.2, 0.5, 0.8))")).first()[0], 1 << 60]
    for i, (low, high) in enumerate(zip(ends, ends[1:])):
        part = landed.where(F.col("src_seq").between(low, high - 1))
        again = landed.where(F.col("src_seq").between(low - 20, low - 1))  # landed once more
        part.unionByName(again).coalesce(1).write.parquet(f"{tmp_dir}/landing/part{i}")

    rows = cut_lineage(explode_payloads(extract_bronze(landed)))
    for passes in row_rule_passes().values():
        rows = rows.where(passes)
    score = risk_score("precipitation_sum", "wind_speed_10m_max", "temperature_2m_max", "temperature_2m_min")
    state, expected = {}, set()
    for r in rows.withColumn("score", score).withColumn("band", risk_band("score")).orderBy("src_seq", "pos").collect():
        seen, newest, band = state.get((r.city, r.forecast_date), (-1, dt.datetime.min, "low"))
        if r.src_seq == seen:
            continue
        if r.fetched_at >= newest:
            if r.band != band:
                expected.add((r.city, r.forecast_date, r.src_seq, r.fetched_at, band, r.band, r.score))
            newest, band = r.fetched_at, r.band
        state[r.city, r.forecast_date] = r.src_seq, newest, band

    def read(path):
        got = [tuple(r) for r in spark.read.schema(S.ALERT_CHANGE).parquet(path).collect()]
        assert len(got) == len(set(got))
        return set(got)

    # the first files, then a restart with all of them, then one batch for everything
    S.alert_changes(S.fetch_stream(spark, f"{tmp_dir}/landing/part[01]", max_files_per_trigger=1), f"{tmp_dir}/changes", f"{tmp_dir}/state")
    first = read(f"{tmp_dir}/changes")
    S.alert_changes(S.fetch_stream(spark, f"{tmp_dir}/landing/*", max_files_per_trigger=1), f"{tmp_dir}/changes", f"{tmp_dir}/state")
    S.alert_changes(S.fetch_stream(spark, f"{tmp_dir}/landing/*"), f"{tmp_dir}/at-once", f"{tmp_dir}/state-at-once")
    assert first < expected and read(f"{tmp_dir}/changes") == read(f"{tmp_dir}/at-once") == expected


def test_a_stopped_batch_delivers_its_changes_once(spark, small, tmp_dir, monkeypatch):
    spark.read.parquet(f"{small}/forecast_fetches.parquet").where("src_seq < 60").coalesce(1).write.parquet(f"{tmp_dir}/landing")

    def run():
        S.alert_changes(S.fetch_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/changes", f"{tmp_dir}/state")
        return sorted(map(tuple, spark.read.schema(S.ALERT_CHANGE).parquet(f"{tmp_dir}/changes").collect()))

    with monkeypatch.context() as stopped:
        stopped.setattr(S.LoadLog, "append", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run()
    delivered = sorted(map(tuple, spark.read.schema(S.ALERT_CHANGE).parquet(f"{tmp_dir}/changes").collect()))
    assert delivered and run() == delivered


def test_band_changes_need_no_python(spark):
    """City-days are many, and a call of Python for each would take most of the time."""
    rows = spark.createDataFrame([], "city string, forecast_date date, src_seq long, pos int, fetched_at timestamp_ntz, risk_score double")
    plan = S._judged(rows, spark.createDataFrame([], S.BAND_STATE))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Python" not in plan and "Pandas" not in plan
