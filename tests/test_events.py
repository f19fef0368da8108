"""Weather events against all pairs of facts, on made-up places around a pole and the date line, and on stored tables."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest
from gustline import schemas
from gustline.operators.events import event_facts, weather_events
from gustline.plans import report_jobs
from gustline.sources.tables import read_warehouse


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = (map(radians, p) for p in (a, b))
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(h)))


def _by_pairs(regions, cities, facts, threshold, km):
    known, place = {r.id for r in regions}, {c.id: c for c in cities}
    rows = [f for f in facts if f.city_id in place and place[f.city_id].admin_id in known
            and f.risk_score is not None and f.risk_score == f.risk_score and f.risk_score > threshold]
    root = {f.id: f.id for f in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    def near(a, b):
        p, q = ((place[f.city_id].lat, place[f.city_id].lng) for f in (a, b))
        return a.city_id == b.city_id or (None not in p + q and _km(p, q) <= km)

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if abs((a.forecast_date - b.forecast_date).days) <= 1 and near(a, b):
                low, high = sorted((find(a.id), find(b.id)))
                root[high] = low
    events = {}
    for f in rows:
        events.setdefault(find(f.id), []).append(f)
    return sorted((e, min(f.forecast_date for f in fs), max(f.forecast_date for f in fs), len({f.city_id for f in fs}),
                   len({place[f.city_id].admin_id for f in fs}), len({(f.city_id, f.forecast_date) for f in fs}), max(f.risk_score for f in fs))
                  for e, fs in events.items())


def _columns(rows):
    return sorted((r.event_id, r.start_date, r.end_date, r.cities, r.regions, r.city_days, r.max_risk) for r in rows.collect())


@pytest.mark.parametrize("km", [0, 50, 400])
def test_events_equal_those_found_by_comparing_all_facts(spark, km):
    rng = random.Random(km)
    centres = [(89.8, 0.0), (10.0, 179.9), (10.0, -179.9), (-45.0, 20.0)]
    places = [(lat + rng.uniform(-1, 0.2), (lng + rng.uniform(-1, 1) + 180) % 360 - 180) for lat, lng in centres for _ in range(15)] + [(None, None), (None, 3.0)]
    cities = [(i, f"c{i}", lat, lng, i % 4) for i, (lat, lng) in enumerate(places)]
    facts = []
    for i in range(300):
        score = rng.choice([None, float("nan"), 50.0, 50.5, 60.0, 99.0, 70.0, 80.0])
        facts.append((i + 10, rng.randrange(len(places) + 2), dt.date(2026, 3, 1) + dt.timedelta(rng.randrange(12))) + (None,) * 10 + (score, None))
    tables = (spark.createDataFrame([(i, f"r{i}") for i in range(3)], schemas.ADMIN_REGION),
              spark.createDataFrame(cities, schemas.CITY), spark.createDataFrame(facts, schemas.WEATHER_DETAIL))
    members = event_facts(tables[2], tables[1], tables[0], km=km)
    assert _columns(weather_events(members)) == _by_pairs(*(t.collect() for t in tables), 50, km)
    assert members.count() == members.select("id").distinct().count()


def test_no_facts_make_no_events(spark):
    empty = [spark.createDataFrame([], s) for s in (schemas.WEATHER_DETAIL, schemas.CITY, schemas.ADMIN_REGION)]
    assert weather_events(event_facts(*empty)).count() == 0


def test_events_of_stored_facts(spark, small):
    want = _by_pairs(*(t.collect() for t in read_warehouse(spark, small)), 10, 50)
    assert want and _columns(report_jobs.weather_events(spark, small, 10)) == want
