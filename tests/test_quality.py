"""Quality rules, report, gate and quarantine on made-up runs."""

from fetch_rows import fetch_row, fetches, payload
from gustline.plans.layers import Layers


def _gate(spark, rows):
    L = Layers(fetches(spark, rows), materialise=False)
    return {r.run_date.isoformat(): (r.status, r.failed_rule, r.failures) for r in L.gate.collect()}, L


def test_good_run_accepted_and_bad_run_refused_independently(spark):
    good = payload(["2026-03-01", "2026-03-02"], [20.0, 60.0])
    hot = payload(["2026-03-01", "2026-03-02"], [20.0, 60.1])
    gate, L = _gate(spark, [fetch_row(1, "A", good), fetch_row(2, "B", hot, run_date="2026-03-02")])
    assert gate["2026-03-01"] == ("accepted", None, 0)
    assert gate["2026-03-02"] == ("refused", "temperature_2m_max", 1)
    assert {r.run_date.isoformat() for r in L.silver.collect()} == {"2026-03-01"}


def test_tmax_bounds_inclusive(spark):
    ok = payload(["2026-03-01", "2026-03-02"], [-20.0, 60.0])
    gate, _ = _gate(spark, [fetch_row(1, "A", ok)])
    assert gate["2026-03-01"][0] == "accepted"


def test_rule_order_and_payload_rule(spark):
    broken = '{"time": ["2026-03-01"], "temperature_2m_max": [1.0'  # made-up truncated payload
    uneven = payload(["2026-03-01", "2026-03-02"], [1.0, 2.0], precipitation_sum=[0.0])
    neg = payload(["2026-03-01"], [10.0], precipitation_sum=[-0.1], wind_speed_10m_max=[-1.0])
    gate, L = _gate(spark, [fetch_row(1, "A", broken), fetch_row(2, "B", uneven), fetch_row(3, "C", neg)])
    assert gate["2026-03-01"] == ("refused", "payload", 4)
    report = {(r.rule): r.failures for r in L.report.collect()}
    assert report == {"payload": 2, "temperature_2m_max": 0, "precipitation_sum": 1, "wind_speed_10m_max": 1,
                      "forecast_date": 0}
    v = L.violations.collect()
    assert sorted(r.rule for r in v) == ["payload", "payload", "precipitation_sum", "wind_speed_10m_max"]
    assert {r.src_seq for r in v if r.rule == "payload"} == {1, 2}


def test_missing_values_fail(spark):
    no_temp = payload(["2026-03-01", "2026-03-02"], [None, None])
    no_date = payload([None, None], [1.0, 2.0])
    gate, L = _gate(spark, [fetch_row(1, "A", no_temp), fetch_row(2, "B", no_date, run_date="2026-03-05")])
    assert gate["2026-03-01"][:2] == ("refused", "temperature_2m_max")
    assert gate["2026-03-05"][:2] == ("refused", "forecast_date")


def test_failed_fetches_do_not_stop_the_batch(spark):
    good = payload(["2026-03-01"], [20.0])
    rows = [fetch_row(1, "A", good), fetch_row(2, "B", None, status=500), fetch_row(3, "C", None, status=None)]
    gate, L = _gate(spark, rows)
    assert gate["2026-03-01"] == ("accepted", None, 0)
    assert [r.city for r in L.silver.collect()] == ["A"]
