"""Stored daily sketches against exact counts and ranks."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from resalytics import jobs
from resalytics.operators.orders import current_order_lines
from resalytics.plans.price_trend import daily_delivery_prices, delivery_price_trend_approx
from resalytics.plans.visitor_overlap import LOG_ENTRIES, visitor_overlap_approx
from resalytics.sources.tables import Tables


def test_shared_visitors_beyond_the_exact_range(spark):
    # Group a has visitors 0 to 119,999 over two days, group b has 80,000 to 199,999 on the second day.
    visits = spark.range(200_000).select(
        F.explode(F.expr("""filter(array(
            if(id < 70000, struct(date'2021-12-01' AS day, 'a' AS content_group), null),
            if(id BETWEEN 50000 AND 119999, struct(date'2021-12-02' AS day, 'a' AS content_group), null),
            if(id >= 80000, struct(date'2021-12-02' AS day, 'b' AS content_group), null)), x -> x IS NOT NULL)""")).alias("seen"),
        F.xxhash64("id").alias("visitor"),
    )
    daily = visits.groupBy("seen.day", "seen.content_group").agg(F.theta_sketch_agg("visitor", LOG_ENTRIES).alias("visitors"))
    rows = {(r.last_day.day, r.group_a, r.group_b): r.visitors for r in visitor_overlap_approx(daily, 2).collect()}
    assert rows.keys() == {(1, "a", "a"), (2, "a", "a"), (2, "a", "b"), (2, "b", "b")}
    for key, exact, union in [((1, "a", "a"), 70_000, 70_000), ((2, "a", "a"), 120_000, 120_000),
                              ((2, "a", "b"), 40_000, 200_000), ((2, "b", "b"), 120_000, 120_000)]:
        assert abs(rows[key] - exact) <= 0.03 * union


@pytest.mark.parametrize("days", [1, 28, 400])
def test_price_deciles_have_the_right_ranks(spark, sf01, days):
    lines = Tables(spark, sf01).order_lines
    sold = defaultdict(list)
    for r in current_order_lines(lines).select(F.to_date("created_at").alias("day"), "delivery_provider", "delivery_price").collect():
        sold[False, r.delivery_provider, r.day].append(r.delivery_price)
        sold[True, None, r.day].append(r.delivery_price)
    last = max(day for _, _, day in sold)
    want = defaultdict(list)
    for (overall, carrier, day), prices in sold.items():
        for later in range(days):
            if day + dt.timedelta(later) <= last:
                want[day + dt.timedelta(later), overall, carrier] += prices
    rows = delivery_price_trend_approx(daily_delivery_prices(lines), days).collect()
    assert {tuple(r)[:3] for r in rows} == want.keys() and len(rows) == len(want)
    for r in rows:
        prices = sorted(want[tuple(r)[:3]])
        assert r.n == len(prices) and len(r.quantiles) == 11
        assert (r.quantiles[0], r.quantiles[-1]) == (prices[0], prices[-1])
        assert r.quantiles == sorted(r.quantiles)
        for i, price in enumerate(r.quantiles[1:-1], 1):
            low, high = bisect_left(prices, price) + 1, bisect_right(prices, price)
            assert low <= high, "a price that was asked"
            assert low - 0.01 * r.n - 1 <= i * r.n / 10 <= high + 0.01 * r.n + 1


def test_stored_days_answer_other_runs(spark, sf001):
    jobs.visitor_overlap_approx(spark, sf001).count()
    stored = spark.read.parquet(jobs.output_path(spark, sf001, "daily_visitors"))
    sessions = Tables(spark, sf001).sessions()
    exact = sessions.agg(F.count_distinct("fullVisitorId")).first()[0]
    whole_period = visitor_overlap_approx(stored.withColumn("content_group", F.lit("any")), 10_000)
    last = whole_period.orderBy(F.desc("last_day")).first()
    assert last.visitors <= exact and last.visitors > 0
