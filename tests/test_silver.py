"""Bronze -> silver: date repair, keep-first, interpolation, payload spellings."""

import collections
import datetime as dt

import duckdb
import pytest

import brute
from fetch_rows import fetch_row, fetches, payload
from gustline.operators.silver import carry_dates, interpolate, keep_first, repair_dates, whole_series
from gustline.plans.layers import Layers
from gustline.sources.tables import read_fetches

D = dt.date


def silver_of(spark, rows, column="temperature_2m_max"):
    L = Layers(fetches(spark, rows), materialise=False)
    got = L.silver_pre.orderBy("src_seq", "pos").collect()
    return [(r.forecast_date, r[column]) for r in got]


def one_city(*pairs, spelling="json"):
    """One payload per call: pairs of (date text or None, value or None)."""
    dates = [p[0] for p in pairs]
    values = [p[1] for p in pairs]
    return payload(dates, values, spelling=spelling)


def test_interior_gap(spark):
    d = one_city(("2026-03-01", 10), (None, None), ("bad", None), ("2026-03-04", 16))
    assert silver_of(spark, [fetch_row(1, "A", d)]) == [
        (D(2026, 3, 1), 10.0), (D(2026, 3, 2), 12.0), (D(2026, 3, 3), 14.0), (D(2026, 3, 4), 16.0)]


def test_edge_values(spark):
    d = one_city(("2026-03-01", None), ("2026-03-02", 4), ("2026-03-03", None))
    assert [v for _, v in silver_of(spark, [fetch_row(1, "A", d)])] == [4.0, 4.0, 4.0]


def test_month_rollover(spark):
    d = one_city(("2026-02-28", 5), (None, 6))
    assert silver_of(spark, [fetch_row(1, "A", d)]) == [(D(2026, 2, 28), 5.0), (D(2026, 3, 1), 6.0)]


def test_leading_missing_date_takes_first_valid(spark):
    d = one_city((None, 1), ("2026-03-02", 2), ("2026-03-03", 3))
    assert silver_of(spark, [fetch_row(1, "A", d)]) == [(D(2026, 3, 2), 1.0), (D(2026, 3, 3), 3.0)]


def test_repair_hits_a_real_date(spark):
    d = one_city(("2026-03-01", 1), (None, 2), ("2026-03-02", 3))
    assert silver_of(spark, [fetch_row(1, "A", d)]) == [(D(2026, 3, 1), 1.0), (D(2026, 3, 2), 2.0)]


def test_duplicate_uneven_dates(spark):
    d = one_city(("2026-03-01", 0), ("2026-03-01", 50), ("2026-03-02", None), ("2026-03-10", 10))
    assert silver_of(spark, [fetch_row(1, "A", d)]) == [
        (D(2026, 3, 1), 0.0), (D(2026, 3, 2), 5.0), (D(2026, 3, 10), 10.0)]


def test_repair_crosses_payloads_in_arrival_order(spark):
    first = one_city(("2026-03-01", 1), ("2026-03-02", 2))
    second = one_city((None, 3), (None, 4))
    got = silver_of(spark, [fetch_row(2, "A", second), fetch_row(1, "A", first)])
    assert got == [(D(2026, 3, 1), 1.0), (D(2026, 3, 2), 2.0), (D(2026, 3, 3), 3.0), (D(2026, 3, 4), 4.0)]


def test_python_literal_and_json_spellings_agree(spark):
    pairs = [("2026-03-01", 10.5), (None, None), ("n/a", float("nan")), ("2026-03-04", 16)]
    a = silver_of(spark, [fetch_row(1, "A", one_city(*pairs, spelling="json"))])
    b = silver_of(spark, [fetch_row(1, "A", one_city(*pairs, spelling="python"))])
    assert a == b and len(a) == 4


def test_odd_elements_become_missing(spark):
    # made-up payload text with odd entries: 'n/a', NaN, None and an impossible date
    text = ("{'time': ['2026-03-01', '2026-02-30', '31/09/2026', ''], "
            "'temperature_2m_max': [1.0, 'n/a', NaN, None], 'temperature_2m_min': [1, 2, 3, 4], "
            "'precipitation_sum': [0, 0, 0, 0], 'precipitation_probability_max': [1, 1, 1, 1], "
            "'wind_speed_10m_max': [1, 1, 1, 1], 'wind_gusts_10m_max': [1, 1, 1, 1], 'weather_code': [0, 0, 0, 0]}")
    got = silver_of(spark, [fetch_row(1, "A", text)])
    assert got == [(D(2026, 3, 1), 1.0), (D(2026, 3, 2), 1.0), (D(2026, 3, 3), 1.0), (D(2026, 3, 4), 1.0)]


def test_series_are_per_run_and_exact_city(spark):
    d1 = one_city(("2026-03-01", 1), ("2026-03-02", None))
    d2 = one_city(("2026-03-01", 9), ("2026-03-02", 11))
    rows = [fetch_row(1, "A", d1), fetch_row(2, "A ", d2), fetch_row(3, "A", d2, run_date="2026-03-02")]
    L = Layers(fetches(spark, rows), materialise=False)
    got = {(r.run_date, r.city, r.forecast_date): r.temperature_2m_max for r in L.silver_pre.collect()}
    assert got[(D(2026, 3, 1), "A", D(2026, 3, 2))] == 1.0
    assert got[(D(2026, 3, 1), "A ", D(2026, 3, 2))] == 11.0
    assert got[(D(2026, 3, 2), "A", D(2026, 3, 1))] == 9.0


def _brute_silver(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (src_seq) src_seq, run_date, city, daily FROM '{folder}/forecast_fetches.parquet' "
        "WHERE http_status = 200 AND daily IS NOT NULL ORDER BY src_seq").fetchall()
    series = collections.defaultdict(list)
    for s, r, c, d in rows:
        p = brute.parse_payload(d)
        if p is None:
            continue
        for pos, date, ms in brute.explode(p):
            series[(r, c)].append(((s, pos), date, ms))
    out = {}
    for (r, c), rs in series.items():
        for _, d, ms in brute.clean_series(sorted(rs, key=lambda x: x[0])):
            out[(r, c, d)] = ms
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silver_matches_row_by_row_walk(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = _brute_silver(folder)
    got = {(r.run_date, r.city, r.forecast_date): r for r in Layers(read_fetches(spark, folder)).silver_pre.collect()}
    assert set(got) == set(expected)
    for k, ms in expected.items():
        for m, v in ms.items():
            g = got[k][m]
            assert (v is None) == (g is None) and (v is None or abs(v - g) < 1e-9), (k, m, v, g)


def test_empty_payload_counts_as_one_row(spark):
    rows = [fetch_row(1, "A", one_city(("2026-03-01", 1))), fetch_row(2, "A", payload([])), fetch_row(3, "A", one_city((None, 3)))]
    assert [d for d, _ in silver_of(spark, rows)] == [D(2026, 3, 1), D(2026, 3, 2), D(2026, 3, 3)]


def test_dates_carry_over_ranges_as_within_one(spark):
    rows = [(D(2026, 3, 1), city, i, 1 + i % 3, *((None, None) if i % 4 else ((0, D(2026, 3, 1 + i)), D(2026, 3, 1 + i))))
            for city in ("A", "B", None) for i in range(1, 13)]
    summary = spark.createDataFrame(rows, "run_date date, city string, src_seq long, n int, last struct<i:long,d:date>, first date")
    one, many = (sorted(map(tuple, carry_dates(summary, range_size=size).collect()), key=repr) for size in (1000, 3))
    assert one == many and len(one) == 36


def test_gaps_in_single_payloads_are_filled_without_a_shuffle(spark):
    dates = [f"2026-03-0{i}" for i in range(1, 8)]
    gaps = [[None, 3, None, None, 7.5, 1, None], [None] * 7, [1, 2, 3, 4, 5, 6, 7], ["NaN", 0.1, "n/a", 0.7, None, None, 1]]
    rows = [fetch_row(i, f"City {i}", payload(dates[::-1] if i % 2 else dates, g, precipitation_sum=g[::-1])) for i, g in enumerate(gaps)]
    parsed = Layers(fetches(spark, rows)).parsed
    filled, walked = whole_series(parsed), interpolate(keep_first(repair_dates(parsed)))
    assert sorted(filled.select(*walked.columns).collect()) == sorted(walked.collect())
    assert "Exchange" not in filled._jdf.queryExecution().executedPlan().toString()
