"""Every report with a SQL statement beside it must return exactly that SQL's rows."""

from __future__ import annotations

import pytest

from resalytics import jobs
from resalytics.plans import reference_sql, reports_with_sql
from tests.oracle import assert_matches_sql

REPORTS = [name for name in reports_with_sql() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_at_small_scale(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches_sql(df, sf01, reference_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, reference_sql(name))
