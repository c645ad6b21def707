"""The delivery forecast, made on a past day, against what happened later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from resalytics.plans import delivery_forecast
from resalytics.sources.tables import Tables
from tests.conftest import data_root
from tests.rows import table


def test_forecast_beats_the_median_of_earlier_shipments(spark):
    t = Tables(spark, str(data_root() / "sf0.1"))
    past = delivery_forecast.shipments(t.tickets, t.ticket_history, t.order_lines, dt.date(2021, 6, 1))
    took = F.datediff("delivered", "ordered") / 7.0
    median = past.where("delivered is not null").agg(F.percentile(took, 0.5)).first()[0]
    later = delivery_forecast.shipments(t.tickets, t.ticket_history, t.order_lines).where("delivered is not null")
    compared = delivery_forecast.forecast(past).join(later.select("issues_id", took.alias("took")), "issues_id").where("took <= 20")
    so_far = F.greatest(F.lit(median), "weeks_so_far")
    n, least, model, plain = compared.agg(
        F.count("*"), F.min(F.col("expected_weeks") - F.col("weeks_so_far")),
        F.avg(F.abs(F.col("took") - F.col("expected_weeks"))), F.avg(F.abs(F.col("took") - so_far)),
    ).first()
    assert n > 100 and least >= 0
    assert model < 0.9 * plain


def test_nothing_to_learn_from(spark):
    empty = [table(spark, name) for name in ("tickets", "ticket_history", "order_lines")]
    assert delivery_forecast.forecast(delivery_forecast.shipments(*empty)).count() == 0
