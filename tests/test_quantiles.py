"""Approximate quantiles against exact ranks computed in plain Python.

A reported quantile must be a value present in its group whose rank lies
within 1% of the group's size (and at least one position) of the exact rank.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from resalytics import jobs
from resalytics.functions.dates import month_start, utc_date
from resalytics.operators.orders import current_order_lines
from resalytics.sources.tables import Tables


def rank_close(values: list, value, target: float) -> bool:
    """Whether `value` occurs in sorted `values` at a 1-based rank near `target`."""
    lo = bisect.bisect_left(values, value)
    hi = bisect.bisect_right(values, value)
    if lo == hi:
        return False
    slack = max(0.01 * len(values), 1.0)
    return lo + 1 - slack <= target <= hi + slack


def groups(rows, key, value):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(value(r))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_delivery_price_deciles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = current_order_lines(Tables(spark, data_dir).order_lines).where(F.col("delivery_price").isNotNull())
    exact = groups(
        lines.select("delivery_provider", month_start(utc_date("created_at")).alias("month"), "delivery_price").collect(),
        lambda r: (r.delivery_provider, r.month),
        lambda r: r.delivery_price,
    )
    result = jobs.delivery_price_quantiles_approx(spark, data_dir).collect()
    assert {(r.delivery_provider, r.month) for r in result} == set(exact)
    for r in result:
        values = exact[(r.delivery_provider, r.month)]
        assert r.n == len(values)
        q = r.quantiles
        assert len(q) == 11 and q[0] == values[0] and q[-1] == values[-1]
        assert q == sorted(q)
        for i in range(1, 10):
            assert rank_close(values, q[i], i * len(values) / 10), (r, i)
