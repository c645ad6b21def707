"""The wide order-line table: lookups that match, match several times or not at all."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from resalytics.plans.mart import order_line_mart
from tests.plans import exchanges
from tests.rows import DAY, line, listing, table


def mart(spark, *lines: dict, products=(), refunds=(), tickets=(), history=(), sessions=()):
    others = {"products": products, "refunds": refunds, "tickets": tickets, "ticket_history": history, "sessions": sessions}
    return order_line_mart(table(spark, "order_lines", *lines), *(table(spark, name, *rows) for name, rows in others.items()))


def test_only_columns_of_the_table_are_moved(spark):
    moved = exchanges(mart(spark, line(1), line(2)))
    assert any("order_product_id" in columns for columns in moved)
    assert not any("order_status" in columns or "order_product_status" in columns for columns in moved)


def test_lookups_match_the_current_version_and_never_add_lines(spark):
    later = {"updated_at": DAY + dt.timedelta(hours=1), "order_status": "canceled", "product_sku": "S9"}
    refund = {"order_number": "C1", "sku": "S1", "type": "late", "amount": Decimal("5.00")}
    ticket = {"ordernumber": "C1", "sku": "S1", "shipping_type": "pickup", "shipping_status": "done"}
    hit = (1, "PAGE", None, None, None, ("o1",), None)
    visit = {"fullVisitorId": "v1", "visitId": 1, "date": "20210301", "hits": [hit, hit], "table_suffix": "20210301"}
    rows = mart(
        spark, line(1), line(2), line(2, **later), line(3, product_sku=None, order_number=None, order_product_status=None),
        products=[listing(1), listing(1, product_id="p0", created_at=DAY - dt.timedelta(days=7)), listing(2), listing(3, sku=None)],
        refunds=[refund, refund, refund | {"amount": Decimal("2.00")}, refund | {"order_number": None, "sku": None}],
        tickets=[ticket | {"issues_id": "t1"}, ticket | {"issues_id": "t2"}],
        history=[{"issues_id": "t2", "date": DAY, "updated_field": "status", "old_value": "", "new_value": "done"}],
        sessions=[visit, visit, visit | {"visitId": 2}],
    ).collect()
    found = {
        r.order_product_id: (r.product_sku, r.is_post_cancel, r.product_id, r.days_listed, r.refunded_amount, r.pickup_date, r.n_sessions)
        for r in rows
    }
    assert len(rows) == 3 and found == {
        "l1": ("S1", True, "p0", 7, Decimal("7.00"), dt.date(2021, 2, 26), 2),
        "l2": ("S9", False, None, None, Decimal("0.00"), None, 0),
        "l3": (None, None, None, None, Decimal("0.00"), None, 0),
    }
