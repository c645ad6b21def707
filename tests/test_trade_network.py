"""Scores on the graph of trades against a dense solution of the same equations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from resalytics.plans.trade_network import bypass_network_risk, links_between
from tests.rows import DAY, line, table


def review(n, verdict="off_platform", closed=DAY):
    return {"review_id": f"r{n}", "order_number": f"C{n}", "sku": f"S{n}", "opened_at": DAY, "closed_at": closed, "verdict": verdict}


def dense_scores(trades, confirmed):
    users = sorted({user for pair in trades for user in pair})
    place = {user: i for i, user in enumerate(users)}
    w, cases = np.zeros((len(users), len(users))), np.zeros(len(users))
    for n, (a, b) in enumerate(trades):
        w[place[a], place[b]] += 1
        w[place[b], place[a]] += 1
        cases[[place[a], place[b]]] += n in confirmed
    total = w.sum(axis=0)
    score = np.linalg.solve(np.eye(len(users)) - 0.85 * w / total, 0.15 * cases / cases.sum())
    return {u: (int(c), s, s / t * total.sum()) for u, c, s, t in zip(users, cases, score, total)}


def test_scores_solve_the_equations(spark):
    rng = np.random.default_rng(5)
    trades = [(f"u{a}", f"u{b}") for a, b in rng.zipf(1.6, (150, 2)) % 40 if a != b]
    trades += [(f"chain{i}", f"chain{i + 1}") for i in range(12)] + [("u1", "chain0"), ("apart1", "apart2"), ("apart2", "apart3")]
    confirmed = {0, 3, 7}
    lines = [line(n, customer_id=a, seller_id=b) for n, (a, b) in enumerate(trades)]
    # Neither a trade with oneself nor one without a buyer counts, and a repeated review counts once.
    lines += [line(900, customer_id="u1", seller_id="u1"), line(901, customer_id=None)]
    reviews = [review(n) for n in (*confirmed, 3, 900)] + [review(5, "genuine"), review(6, None, None)]
    rows = bypass_network_risk(table(spark, "order_lines", *lines), table(spark, "refund_reviews", *reviews)).collect()
    want = dense_scores(trades, confirmed)
    assert len(rows) == len(want)
    for r in rows:
        assert (r.confirmed, r.score, r.lift) == pytest.approx(want[r.user_id], rel=0.005, abs=0)
    assert sum(r.score for r in rows) == pytest.approx(1, rel=0.005)


def test_only_what_was_known_counts(spark):
    later = DAY + dt.timedelta(days=5)
    lines = table(spark, "order_lines", line(1), line(2, seller_id="s2", created_at=later), line(3, seller_id="s3"))
    reviews = table(spark, "refund_reviews", review(1), review(3, closed=later))
    known = {r.user_id: r.confirmed for r in bypass_network_risk(lines, reviews, as_of=DAY + dt.timedelta(days=1)).collect()}
    assert known == {"b1": 1, "s1": 1, "s3": 0}
    assert bypass_network_risk(lines, table(spark, "refund_reviews")).collect() == []


def test_a_step_leaves_the_links_where_they_are(spark):
    pairs = spark.createDataFrame([("a", "b", 2), ("b", "c", 1)], "one string, other string, trades long")
    users = spark.createDataFrame([("a", 0, 2, 0.1), ("b", 1, 3, 0.0), ("c", 2, 1, 0.0)], "user_id string, id long, trades long, own double")
    links = links_between(pairs, users)
    assert {(r.giver, r.taker): r.weight for r in links.collect()} == pytest.approx(
        {(0, 0): 0.1, (1, 1): 0, (2, 2): 0, (0, 1): 0.85 * 2 / 3, (1, 0): 0.85, (1, 2): 0.85, (2, 1): 0.85 / 3}
    )
    lifts = users.selectExpr("id giver", "own lift").hint("merge")
    plan = links.join(lifts, "giver")._jdf.queryExecution().executedPlan().toString()
    links.unpersist()
    above_links = plan.split("InMemoryTableScan")[0]
    assert "SortMergeJoin" in above_links and "Exchange" not in above_links
