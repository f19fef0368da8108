"""Every job with reference SQL beside it gives the same rows as DuckDB over the
same tables (sf0.001 and the odd tables with nulls and repeated keys)."""

from pathlib import Path

import pytest

import compare
from gustline.plans import pipeline_jobs, report_jobs

SQL_DIR = Path(report_jobs.__file__).parent
JOBS = {p.stem: p for p in sorted(SQL_DIR.glob("*.sql"))}
ORDERED = {"list_regions", "list_cities", "hottest_cities", "rainiest_cities", "riskiest_cities", "riskiest_dates"}


def _job(name):
    return getattr(report_jobs, name, None) or getattr(pipeline_jobs, name)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    df = _job(name)(spark, folder)
    got = df.collect()
    cols, expected = compare.run_sql(folder, JOBS[name].read_text())
    assert list(df.columns) == cols
    compare.assert_same(got, expected, ordered=name in ORDERED, label=name)
