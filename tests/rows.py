"""Rows of the marketplace tables made up for tests, with a default for every column a test doesn't care about."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from resalytics.sources.tables import schema_of

DAY = dt.datetime(2021, 3, 1, 12)


def table(spark, name: str, *rows: dict):
    """Table `name` with the given columns of each row; the others are NULL."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


def line(n: int, **columns) -> dict:
    """Order line number `n`: order `o<n>`, number `C<n>`, sku `S<n>`, sold for 100 euros."""
    return {
        "order_id": f"o{n}", "order_number": f"C{n}", "order_product_id": f"l{n}", "product_sku": f"S{n}",
        "customer_id": "b1", "seller_id": "s1", "created_at": DAY, "updated_at": DAY, "gmv": Decimal("100.00"),
        "delivery_price": Decimal("10.00"), "delivery_provider": "IN_HOUSE", "order_status": "paid",
        "order_product_status": "OK", **columns,
    }


def listing(n: int, **columns) -> dict:
    """Listing `p<n>` of sku `S<n>`."""
    return {
        "product_id": f"p{n}", "sku": f"S{n}", "seller_id": "s1", "status": "published", "is_retail": False,
        "created_at": DAY - dt.timedelta(days=30), "slug_fr": f"table-{n}", "price_value_eur": Decimal("100.00"), **columns,
    }
