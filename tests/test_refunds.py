"""Refund flags on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from resalytics.plans import refunds
from resalytics.sources.tables import schema_of
from tests.rows import line, listing, table

REASON = refunds.IN_SCOPE_REASONS[1]


def test_flags_ratio_and_suspects(spark):
    """A buyer had two objects refunded; one left sale on the day of the order, the other three weeks later."""
    lines = table(spark, "order_lines", line(1), line(2, seller_id="s2"), line(3, customer_id="b2", seller_id="s2"))
    products = table(spark, "products", listing(1, status="sold_out"), listing(2, status="removed_by_seller"), listing(3))
    history = table(
        spark, "product_history",
        {"product_id": "p1", "date": "2021-03-01T18:00:00.000Z", "status": "sold_out"},
        {"product_id": "p2", "date": "2021-03-22T18:00:00.000Z", "status": "removed_by_seller"},
    )
    refund = {"type": REASON, "respo": "CLIENT", "date": "5/3/2021", "amount": Decimal("100.00")}
    refunded = table(
        spark, "refunds",
        {**refund, "order_number": "C1", "sku": "S1"},
        {**refund, "order_number": "C2", "sku": "S2"},
        {**refund, "order_number": "C3", "sku": "S3", "respo": "PLATEFORME"},
        {**refund, "order_number": "C3", "sku": "S3", "type": "Colis perdu"},
    )
    tables = refunded, lines, products, history
    day, refund_day = dt.date(2021, 3, 1), dt.date(2021, 3, 5)
    assert sorted(tuple(r) for r in refunds.refund_bypass_flags(*tables).collect()) == [
        ("C1", "S1", REASON, "CLIENT", "b1", "p1", "sold_out", day, refund_day, 0, False, True),
        ("C2", "S2", REASON, "CLIENT", "b1", "p2", "removed_by_seller", day, refund_day, 21, False, False),
    ]
    assert [tuple(r) for r in refunds.bypass_ratio(*tables).collect()] == [
        (REASON, "CLIENT", "b1", 2, 1, 0.5, Decimal("200.00"))
    ]
    assert sorted(tuple(r) for r in refunds.bypass_suspects(*tables).collect()) == [
        ("b1", "p1", "buyer"), ("b1", "p2", "buyer")
    ]


def test_refund_of_a_sku_the_catalogue_lacks_counts_as_not_relisted(spark):
    at = dt.datetime(2021, 5, 1, 12)
    line = ("o1", "C1", "p1", "S-unknown", "c1", "s1", at, at, Decimal("80.00"), Decimal("5.00"), "IN_HOUSE", "paid", "OK")
    refund = ("C1", "S-unknown", refunds.IN_SCOPE_REASONS[0], "CLIENT", "03/05/2021", Decimal("80.00"))
    flags = refunds.refund_bypass_flags(
        spark.createDataFrame([refund], schema_of("refunds")),
        spark.createDataFrame([line], schema_of("order_lines")),
        spark.createDataFrame([], schema_of("products")),
        spark.createDataFrame([], schema_of("product_history")),
    ).collect()
    assert [(r.relisted, r.bypass, r.product_id) for r in flags] == [(False, False, None)]
