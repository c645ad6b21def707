"""The risk model ranks later refunds it has not seen; odd rows keep their place."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from resalytics.plans import bypass_risk
from resalytics.sources.tables import Tables
from tests.conftest import data_root

SPLIT = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)


def test_later_verdicts_are_ranked_better_than_by_amount_or_chance(spark):
    t = Tables(spark, str(data_root() / "sf0.1"))
    features = bypass_risk.refund_features(t.refunds, t.order_lines, t.products, t.product_history).cache()
    reviews = t.refund_reviews
    model = bypass_risk.fit_bypass_risk(features, reviews.where(F.col("closed_at") < SPLIT))
    later = reviews.where((F.col("opened_at") >= SPLIT) & F.col("verdict").isin("off_platform", "genuine")).select(
        "order_number", "sku", (F.col("verdict") == "off_platform").cast("double").alias("label")
    )
    judged = bypass_risk.bypass_risk(model, features).join(features, bypass_risk.LINE).join(later, bypass_risk.LINE)
    by_risk = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(judged)
    by_amount = BinaryClassificationEvaluator(rawPredictionCol="log_amount").evaluate(judged)
    assert by_risk > max(by_amount, 0.6), (by_risk, by_amount)


def test_every_undecided_refund_gets_one_risk(spark, odd):
    t = Tables(spark, odd)
    risks = bypass_risk.open_refund_risks(t.refunds, t.refund_reviews, t.order_lines, t.products, t.product_history)
    decided = t.refund_reviews.where("verdict is not null").select("order_number", "sku")
    expected = t.refunds.select("order_number", "sku").distinct().join(decided, ["order_number", "sku"], "left_anti")
    rows = risks.collect()
    assert sorted((r.order_number, r.sku) for r in rows) == sorted(tuple(r) for r in expected.collect())
    assert all(0 <= r.risk <= 1 for r in rows)
