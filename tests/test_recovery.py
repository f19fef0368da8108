"""Refreshes from locations, late fetches, salvaged runs and repaired facts, on made-up rows and against loads from scratch."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from fetch_rows import fetches
from gustline.plans import pipeline_jobs
from gustline.sources.tables import read_fetches
from pyspark.sql import functions as F


def _days(start, n):
    d0 = dt.date.fromisoformat(start)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range(n)]


def _facts(store):
    names = {r.id: r.name for r in store.cities().collect()}
    return {(names[r.city_id], r.forecast_date.isoformat()): r.temperature_2m_max for r in store.facts().collect()}


def test_layers_brought_up_to_date_equal_those_made_at_once(spark, small, tmp_dir):
    landed = read_fetches(spark, small)
    since = landed.agg(F.expr("percentile_approx(src_seq, 0.9)")).first()[0]
    got = {r.run_date: r for r in pipeline_jobs.refresh_layers(spark, small, since).collect()}
    assert set(got) == {r.run_date for r in landed.where(F.col("src_seq") >= since).select("run_date").distinct().collect()}
    L = pipeline_jobs.layers(spark, small)
    status = {r.run_date: r.status for r in L.gate.collect()}
    silver = {r.run_date: r["count"] for r in L.silver.groupBy("run_date").count().collect()}
    bronze = {r.run_date: r["count"] for r in L.bronze.groupBy("run_date").count().collect()}
    for day, r in got.items():
        assert (r.status_after, r.silver, r.gold, r.bronze) == (status[day], silver.get(day, 0), silver.get(day, 0), bronze.get(day, 0))
        assert (r.quarantined > 0) == (r.status_after == "refused")
