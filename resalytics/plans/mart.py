"""The wide order-line table that dashboards read: every current line with what is known about it.

Each lookup is reduced to one row per join key first, so no join can add or
drop a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalytics.functions.dates import month_start, utc_date
from resalytics.operators.orders import current_order_lines, is_post_cancel
from resalytics.plans.shipping import DELIVERY, PICKUP, ticket_legs
from resalytics.plans.web import reported_orders

PARTITION = "order_month"


def order_line_mart(
    order_lines: DataFrame,
    products: DataFrame,
    refunds: DataFrame,
    tickets: DataFrame,
    ticket_history: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """One row per current order line, whatever its status, with listing, refunds, shipping dates and web sessions."""
    listing = products.groupBy(F.col("sku").alias("product_sku")).agg(
        F.min(F.struct("product_id", utc_date("created_at").alias("listed_on"))).alias("listing")
    )
    refunded = (
        refunds.distinct()
        .groupBy("order_number", F.col("sku").alias("product_sku"))
        .agg(F.sum("amount").alias("refunded_amount"))
    )
    day, kind = F.col("effective_date"), F.col("shipping_type")
    shipped = (
        ticket_legs(tickets, ticket_history)
        .groupBy(F.col("ordernumber").alias("order_number"), F.col("sku").alias("product_sku"))
        .agg(
            F.max(F.when(kind == PICKUP, day)).alias("pickup_date"),
            F.max(F.when(kind == DELIVERY, day)).alias("delivery_date"),
        )
    )
    visits = (
        reported_orders(sessions)
        .select("order_id", "fullVisitorId", "visitId")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )
    # Each join moves all lines: they are cut to what the table needs first.
    lines = current_order_lines(
        order_lines.select(
            "order_product_id",
            "order_id",
            "order_number",
            "product_sku",
            "customer_id",
            "seller_id",
            utc_date("created_at").alias("order_date"),
            "gmv",
            "delivery_price",
            "delivery_provider",
            is_post_cancel().alias("is_post_cancel"),
            "updated_at",
        )
    ).drop("updated_at")
    item = ["order_number", "product_sku"]
    return (
        lines.join(refunded, item, "left")
        .join(shipped, item, "left")
        .join(listing, "product_sku", "left")
        .join(visits, "order_id", "left")
        .select(
            *lines.columns,
            F.col("listing.product_id").alias("product_id"),
            F.datediff("order_date", "listing.listed_on").alias("days_listed"),
            F.coalesce("refunded_amount", F.lit(0)).cast("decimal(28,2)").alias("refunded_amount"),
            "pickup_date",
            "delivery_date",
            F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"),
        )
    )


def write_order_line_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Write the mart to `path`, partitioned by order month and replacing the last run's, and return it as stored."""
    rows = mart.withColumn(PARTITION, month_start("order_date"))
    rows.hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*mart.columns)
