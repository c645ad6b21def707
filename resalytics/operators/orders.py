"""Order-line stages shared by every sales, refund and shipping report.

The hourly order report holds one row per version of a line. The current
state of a line is its version with the greatest `updated_at`; a later
version may cancel a line, so status filters must run after that reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalytics.functions.dates import utc_date

PAID = "paid"
CANCELED = "canceled"
UNAVAILABLE = "UNAVAILABLE"


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under `order` (one row per key).

    `row_number() == 1` lets Spark insert a partial per-key limit before the
    shuffle, so only one candidate per key and map task crosses the network,
    however many versions a key has.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """Current version of each order line: the row with the latest `updated_at`.

    Rows equal in `order_product_id` and `updated_at` are copies, so the pick is
    deterministic.
    """
    return latest_per_key(order_lines, ["order_product_id"], [F.col("updated_at").desc()])


def is_post_cancel() -> Column:
    """Paid order and a line not marked unavailable (three-valued)."""
    return (F.col("order_status") == PAID) & (F.col("order_product_status") != UNAVAILABLE)


def is_pre_cancel() -> Column:
    """Order paid or canceled."""
    return F.col("order_status").isin(PAID, CANCELED)


def order_status_flags(lines: DataFrame) -> DataFrame:
    """Add nullable `is_post_cancel` and `is_pre_cancel` flags."""
    return lines.withColumns({"is_post_cancel": is_post_cancel(), "is_pre_cancel": is_pre_cancel()})


def post_cancel_lines(order_lines: DataFrame) -> DataFrame:
    """Current lines that are post-cancel; a NULL line status drops the line."""
    return current_order_lines(order_lines).where(is_post_cancel())


def with_order_date(lines: DataFrame, name: str = "order_date") -> DataFrame:
    return lines.withColumn(name, utc_date("created_at"))
