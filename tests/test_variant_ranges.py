"""Bootstrap ranges against an exact bootstrap that draws every visitor."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from resalytics.plans.variant_ranges import redraw_means, variant_gmv_ranges


@pytest.mark.parametrize("visitors, buyers", [(200, 12), (1500, 90)])
def test_range_lies_within_the_exact_one(spark, visitors, buyers):
    rng = np.random.default_rng(visitors)
    spent = np.r_[np.zeros(visitors - buyers), rng.lognormal(5, 1, buyers).round(2)]
    rows = [("a", float(value), int(n)) for value, n in zip(*np.unique(spent, return_counts=True))]
    means = redraw_means(spark.createDataFrame(rows, "group string, value double, n long").repartition(3))
    low, high = means.agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975)))).first()[0]
    exact = np.sort([rng.choice(spent, visitors).mean() for _ in range(20_000)])
    assert np.quantile(exact, 0.015) <= low <= np.quantile(exact, 0.035)
    assert np.quantile(exact, 0.965) <= high <= np.quantile(exact, 0.985)
