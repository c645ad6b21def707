"""Buyer and seller reports over current post-cancel order lines.

Each report reduces the lines to one row per buyer (or seller and month)
with a partially aggregated `groupBy`; calendar grids are generated from the
month span rather than read from data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.functions.dates import (
    month_start,
    months_crossed,
    utc_date,
    whole_elapsed_days,
    whole_years,
)
from resalytics.operators.orders import current_order_lines, is_post_cancel, post_cancel_lines
from resalytics.plans.shipping import is_achieved

DEFAULT_RFM_AS_OF = dt.date(2022, 1, 1)
MONEY = "decimal(28,2)"


def _buyer_lines(order_lines: DataFrame) -> DataFrame:
    return post_cancel_lines(order_lines).where(F.col("customer_id").isNotNull())


def buyer_tenure(order_lines: DataFrame) -> DataFrame:
    """Per buyer: first and last post-cancel order, with days, months crossed and whole years between."""
    spans = _buyer_lines(order_lines).groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at")
    )
    return spans.select(
        "customer_id",
        "first_order_at",
        "last_order_at",
        whole_elapsed_days("last_order_at", "first_order_at").alias("days_between"),
        months_crossed(utc_date("last_order_at"), utc_date("first_order_at")).cast("int").alias("months_crossed"),
        whole_years("last_order_at", "first_order_at").alias("whole_years"),
    )


def repeat_buyers(order_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Buyers with at least `min_orders` distinct post-cancel orders, with their spend."""
    return (
        _buyer_lines(order_lines)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("n_orders"), F.sum("gmv").cast(MONEY).alias("gmv"))
        .where(F.col("n_orders") >= min_orders)
    )


def buyer_rfm(order_lines: DataFrame, as_of: dt.date = DEFAULT_RFM_AS_OF) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (GMV) of each buyer before `as_of`."""
    lines = _buyer_lines(order_lines).withColumn("_d", utc_date("created_at")).where(F.col("_d") < F.lit(as_of))
    return lines.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("_d")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("monetary"),
    )


def buyer_cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Buyers by month of first post-cancel order and how many ordered in each later month.

    Buyer activity is first reduced to distinct (buyer, month); the cohort grid
    (cohort x month offset up to the last month with data) is generated per
    cohort, so months without returning buyers appear with 0.
    """
    buyer_months = (
        _buyer_lines(order_lines)
        .select("customer_id", month_start(utc_date("created_at")).alias("month"))
        .distinct()
    )
    cohorts = buyer_months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    offset = (F.year("month") * 12 + F.month("month")) - (F.year("cohort") * 12 + F.month("cohort"))
    activity = (
        buyer_months.join(cohorts, "customer_id")
        .groupBy("cohort", offset.cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    last_month = buyer_months.agg(F.max("month")).scalar()
    span = (F.year(last_month) * 12 + F.month(last_month)) - (F.year("cohort") * 12 + F.month("cohort"))
    grid = (
        cohorts.select("cohort")
        .distinct()
        .select("cohort", F.explode(F.sequence(F.lit(0), span.cast("int"))).alias("month_offset"))
    )
    sizes = activity.where(F.col("month_offset") == 0).select("cohort", F.col("buyers").alias("cohort_size"))
    return (
        grid.join(activity, ["cohort", "month_offset"], "left")
        .join(sizes, "cohort")
        .select(
            "cohort",
            "month_offset",
            F.col("cohort_size").cast("long").alias("cohort_size"),
            F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
            (F.coalesce("buyers", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"),
        )
    )


def seller_monthly_scorecard(order_lines: DataFrame, refunds: DataFrame, leads: DataFrame) -> DataFrame:
    """Per seller and order month: lines, post-cancel sales, cancellations, refunds and deliveries.

    `leads` are the shipment lead-time rows (see `shipping.shipment_lead_times`).
    Every count is a sum of per-line flags, so one aggregation serves them all.
    """
    refunded = (
        refunds.select("order_number", F.col("sku").alias("product_sku")).distinct().withColumn("_refunded", F.lit(1))
    )
    achieved = leads.where(is_achieved())
    achieved_lines = achieved.select("order_product_id").distinct().withColumn("_achieved", F.lit(1))
    lines = (
        current_order_lines(order_lines)
        .withColumn("month", month_start(utc_date("created_at")))
        .join(refunded, ["order_number", "product_sku"], "left")
        .join(achieved_lines, "order_product_id", "left")
    )
    post = F.coalesce(is_post_cancel(), F.lit(False))
    canceled = (F.col("order_status") == "canceled") | (F.col("order_product_status") == "UNAVAILABLE")
    # Current lines are unique per line id and each joined lookup holds one row
    # per key, so plain counts are distinct line counts.
    counts = lines.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(post.cast("int")).cast("long").alias("n_post_cancel"),
        F.sum(F.when(post, F.col("gmv"))).cast(MONEY).alias("gmv"),
        F.sum(F.coalesce(canceled, F.lit(False)).cast("int")).cast("long").alias("n_canceled"),
        F.sum(F.coalesce("_refunded", F.lit(0))).cast("long").alias("n_refunded"),
        F.sum(F.coalesce("_achieved", F.lit(0))).cast("long").alias("n_achieved"),
    )
    line_keys = current_order_lines(order_lines).select(
        "order_product_id", "seller_id", month_start(utc_date("created_at")).alias("month")
    )
    medians = (
        achieved.select("order_product_id", "delivery_time")
        .join(line_keys, "order_product_id")
        .groupBy("seller_id", "month")
        .agg(F.percentile("delivery_time", 0.5).alias("median_delivery_time"))
    )
    return counts.join(medians, ["seller_id", "month"], "left").select(
        "seller_id",
        "month",
        "n_lines",
        "n_post_cancel",
        "gmv",
        "n_canceled",
        "n_refunded",
        "n_achieved",
        "median_delivery_time",
    )
