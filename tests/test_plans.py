"""Plan shape: filters and column pruning reach the scan, and no Python runs in
the cleaning or reporting plans."""

from gustline.operators import reports as R
from gustline.operators.silver import silver_rows
from gustline.plans.layers import Layers
from gustline.sources.tables import read_fetches, read_warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filter_and_pruning_reach_the_scan(spark, small):
    regions, cities, facts = read_warehouse(spark, small)
    view = R.filter_view(R.report_view(facts, cities, regions), min_risk=60)
    plan = _plan(R.riskiest_cities(view))
    assert "PushedFilters: [IsNotNull(risk_score), GreaterThanOrEqual(risk_score,60.0)" in plan
    fact_scan = [line for line in plan.splitlines() if "weather_detail" in line and "ReadSchema" in line][0]
    assert "temperature_2m_min" not in fact_scan and "wind_gusts_10m_max" not in fact_scan


def test_cleaning_plan_runs_no_python(spark, small):
    L = Layers(read_fetches(spark, small), materialise=False)
    plan = _plan(L.gold)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_cleaning_reads_dates_that_parsing_has_stored(spark, small):
    """Telling payloads that miss a date would otherwise parse every date once per list position."""
    stored = Layers(read_fetches(spark, small)).parsed
    plan = _plan(silver_rows(stored)).upper()
    assert "WINDOW" in plan and "RLIKE" not in plan and "GETTIMESTAMP" not in plan
