"""The report jobs' filters and parameters, and ranks within regions."""

import pytest

from gustline.operators import reports as R
from gustline.plans import report_jobs as jobs


@pytest.fixture(scope="module")
def rows(spark, small):
    return jobs.report_view(spark, small).toPandas()


def test_region_and_lowest_risk(spark, small, rows):
    region = rows.region.min()
    kept = rows[(rows.region == region) & (rows.risk_score >= 20)]
    assert 0 < len(kept) < len(rows)
    assert jobs.all_records(spark, small, region=region, min_risk=20).count() == len(kept)
    kpis = jobs.dashboard_kpis(spark, small, region=region, min_risk=20).first()
    assert (kpis.cities, kpis.max_risk) == (kept.city.nunique(), kept.risk_score.max())


def test_threshold(spark, small, rows):
    above = rows[rows.risk_score > 40]
    assert jobs.risk_alerts(spark, small, threshold=40).count() == len(above)
    streaks = jobs.alert_streaks(spark, small, threshold=40).toPandas()
    assert streaks.days.sum() == len(above[["city", "forecast_date"]].drop_duplicates())


def test_city_and_factor(spark, small, rows):
    city = rows.city.max()
    own = rows[(rows.city == city) & (rows.risk_score >= 0)]
    assert jobs.city_trend(spark, small, city=city).count() == len(own)
    wind = jobs.city_trend_long(spark, small, city=city, factor="wind").toPandas()
    assert sorted(wind.value.dropna()) == sorted(own.wind_speed_10m_max.dropna())
    assert set(wind.metric) == {"wind_speed_10m_max"}


def test_number_of_cities(spark, small, rows):
    hottest = rows[rows.risk_score >= 0].groupby("city").temperature_2m_max.max().nlargest(8)
    assert [r.max_temperature for r in jobs.hottest_cities(spark, small, k=8).orderBy("rank").collect()] == list(hottest)


def test_stale_after(spark, small, rows):
    last = rows.forecast_date.max()
    some = {r.city_id for r in jobs.stale_cities(spark, small, as_of=last, days=10).collect()}
    more = {r.city_id for r in jobs.stale_cities(spark, small, as_of=last, days=0).collect()}
    assert some < more


def test_rank_in_region(spark):
    scores = [("N", "a", 50.0), ("N", "b", 49.96), ("N", "c", 49.99), ("N", "d", 50.0), ("N", "e", 0.0), ("N", "f", None), (None, "g", 3.0)]
    ranks = R.region_city_rank(spark.createDataFrame(scores, "region string, city string, risk_score double"))
    assert {r.city: (r["rank"], r.cities) for r in ranks.collect()} == {
        "a": (1, 6), "d": (1, 6), "c": (3, 6), "b": (4, 6), "e": (5, 6), "f": (6, 6), "g": (1, 1)}


def test_top_city_of_a_tie(spark):
    scores = [("N", "b", 9.0), ("N", "a", 9.0), ("N", "a", 2.0), ("N", "c", None), ("S", "d", None)]
    view = spark.createDataFrame(scores, "region string, city string, risk_score double").selectExpr("*", "date'2026-09-10' AS forecast_date")
    top = {r.region: (r.city, r.risk_score, r.cities) for r in R.top_city_per_region(view).collect()}
    assert top == {"N": ("a", 9.0, 3), "S": ("d", None, 1)}
