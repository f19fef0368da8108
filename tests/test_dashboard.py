"""Every dashboard page against the single reports under the same filters."""

import pytest
from gustline.operators import dashboard as D
from gustline.operators import reports as R
from gustline.plans import report_jobs


@pytest.mark.parametrize("folder, min_risk", [("small", 0), ("odd", 30)])
def test_pages_equal_their_single_reports(spark, request, tmp_dir, folder, min_risk):
    folder = request.getfixturevalue(folder)
    figures, parts = report_jobs.write_dashboard(spark, folder, f"{tmp_dir}/pages", min_risk, k=3, threshold=25)
    figures = figures.collect()
    whole = report_jobs.view(spark, folder)
    regions = [r.region for r in R.list_regions(whole).collect()]
    assert {r.page for r in figures} == {*regions, D.ALL_REGIONS}
    busiest = max(regions, key=lambda x: whole.where(whole.region == x).count())
    for page in (busiest, D.ALL_REGIONS):
        view = R.filter_view(whole, None if page == D.ALL_REGIONS else page, min_risk)
        head = R.dashboard_kpis(view).first()
        expected = {("kpi", i, c, head[c]) for i, c in enumerate(D.KPIS, 1)}
        for section, report in (("hottest", R.hottest_cities), ("rainiest", R.rainiest_cities), ("riskiest", R.riskiest_cities)):
            expected |= {(section, *r) for r in map(tuple, report(view, 3).collect())}
        assert {(r.section, r.position, r.label, r.value) for r in figures if r.page == page} == expected
        singles = {"map_points": R.map_points(view), "risk_alerts": R.risk_alerts(view, 25), "list_cities": R.list_cities(view), "all_records": R.all_records(view)}
        for name, single in singles.items():
            written = spark.read.parquet(f"{tmp_dir}/pages/{name}").where(f"page = '{page}'").select(*single.columns)
            assert sorted(map(repr, written.collect())) == sorted(map(repr, single.collect())), name
        city = R.list_cities(view).first().city
        trend = spark.read.parquet(f"{tmp_dir}/pages/city_trend").where(f"page = '{page}'").where(f"city = '{city}'")
        assert trend.count() == R.city_trend(view, city).count()
    assert len(parts) == 6


def test_page_without_rows_still_has_its_headline_figures(spark, small):
    view = report_jobs.view(spark, small)
    rows = D.page_figures(D.page_names(view), D.page_rows(view, min_risk=101)).collect()
    assert {(r.position, r.value) for r in rows} == {(1, 0.0), (2, None), (3, None), (4, None)}
