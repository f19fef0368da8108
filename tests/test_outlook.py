"""The alert outlook against a plain count on made-up forecasts, and its error on stored ones."""

import datetime as dt
import random
from collections import Counter
from math import ceil

import pytest
from gustline.operators.outlook import alert_outlook, learn_outlook, outlook_errors
from gustline.plans import pipeline_jobs
from gustline.session import cut_lineage

SCHEMA = "run_date date, city string, forecast_date date, risk_score double"
START = dt.date(2026, 3, 1)


def _forecasts(seed):
    """Made-up forecasts of three cities over twenty runs; some scores are missing and one city skips runs."""
    pick = random.Random(seed)
    return [(START + dt.timedelta(run), city, START + dt.timedelta(run + lead), pick.choice([None, 0.0, 12.0, 20.0, 20.01, 33.0, 100.0]))
            for run in range(20) for city in ("a", "b", "c") for lead in range(4 if run < 15 else 6) if city != "c" or run % 3]


def _by_counting(rows, cutoff, threshold):
    outcome = {(c, d): int(s > threshold) for r, c, d, s in rows if r == d and s is not None and r <= cutoff}
    band = lambda s: ceil((s - threshold) / 5)
    cells, alerts = Counter(), Counter()
    for run, city, day, score in rows:
        if score is not None and run < day <= cutoff and (city, day) in outcome:
            for key in (((day - run).days, band(score)), band(score), None):
                cells[key] += 1
                alerts[key] += outcome[city, day]
    share = lambda key, prior: (alerts[key] + 20 * prior) / (cells[key] + 20)
    out = {}
    for run, city, day, score in rows:
        if score is not None and cutoff < run < day:
            of_band = share(band(score), alerts[None] / cells[None]) if cells[None] else None
            cell = ((day - run).days, band(score))
            out[run, city, day] = share(cell, of_band) if cells[cell] else of_band
    return out


@pytest.mark.parametrize("days", [14, 0, -5])
def test_outlook_equals_a_plain_count(spark, days):
    rows, cutoff = _forecasts(days), START + dt.timedelta(days)
    gold = spark.createDataFrame(rows, SCHEMA)
    got = alert_outlook(gold, learn_outlook(gold, cutoff, 20)).collect()
    want = _by_counting(rows, cutoff, 20)
    assert len(got) == len(want) > 0
    assert {(r.run_date, r.city, r.forecast_date): r.probability for r in got} == pytest.approx(want)
    assert all(r.lead_days == (r.forecast_date - r.run_date).days for r in got)


def test_no_forecasts_give_no_outlook(spark):
    gold = spark.createDataFrame([], SCHEMA)
    assert alert_outlook(gold, learn_outlook(gold, START, 20)).collect() == []


def test_outlook_beats_the_plain_forecast_on_stored_runs(spark, data_root):
    gold = cut_lineage(pipeline_jobs.layers(spark, str(data_root / "sf0.01")).gold.select("run_date", "city", "forecast_date", "risk_score"))
    outlook = alert_outlook(gold, learn_outlook(gold, dt.date(2026, 10, 25), 20))
    errors = outlook_errors(outlook, gold, 20).collect()
    assert sum(r.forecasts for r in errors) > 1000
    assert sum(r.error * r.forecasts for r in errors) <= 0.8 * sum(r.plain_error * r.forecasts for r in errors)


def test_stored_model_scores_without_learning_again(spark, small, tmp_dir):
    model = f"{tmp_dir}/model"
    first = pipeline_jobs.alert_outlook(spark, small)
    gold = pipeline_jobs.layers(spark, small).gold
    learn_outlook(gold, dt.date(2026, 10, 25), 20).write.parquet(model)
    assert sorted(first.collect()) == sorted(pipeline_jobs.alert_outlook(spark, small, model=model).collect())
