"""Sales reports over current post-cancel order lines.

Every report starts from the current version of each line (see
`operators.orders`) and aggregates by UTC order date or a coarser period.
Daily figures are computed once and reused, so a report reads the order lines
through a single shuffle on the line id and a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalytics.functions.dates import (
    MICROS_PER_DAY,
    add_years,
    date_start_timestamp,
    month_start,
    months_later,
    parse_yyyymmdd,
    saturday_week,
    utc_date,
    utc_hour_start,
    whole_months,
)
from resalytics.operators.curves import threshold_curve
from resalytics.operators.orders import (
    PAID,
    current_order_lines,
    is_post_cancel,
    order_status_flags,
    post_cancel_lines,
)

MONEY = "decimal(28,2)"


def order_line_flags(order_lines: DataFrame) -> DataFrame:
    """Current version of each line with its post-cancel and pre-cancel flags."""
    return order_status_flags(current_order_lines(order_lines)).select(
        "order_product_id",
        "order_id",
        "order_status",
        "order_product_status",
        "is_post_cancel",
        "is_pre_cancel",
    )


def daily_sales(order_lines: DataFrame) -> DataFrame:
    """Post-cancel GMV and distinct orders per UTC order day.

    `gmv` is NULL on a day whose lines all lack a GMV.
    """
    return (
        post_cancel_lines(order_lines)
        .groupBy(utc_date("created_at").alias("created_at"))
        .agg(
            F.sum("gmv").cast(MONEY).alias("gmv"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def period_shift_align(
    series: DataFrame,
    date_col: str,
    measures: list[str],
    years: int = 1,
    suffix: str = "_last_year",
) -> DataFrame:
    """Align a daily series with itself shifted `years` later.

    Each measure `m` gains a partner `m + suffix` holding the value of the same
    calendar date `years` earlier; values landing on the same date (29 February
    moves to 28 February) are summed. A date present on only one side gets 0
    on the other. The series is small (one row per date), so the union and
    re-aggregation cost one tiny shuffle.
    """
    current = series.select(
        F.col(date_col),
        *[F.col(m) for m in measures],
        *[F.lit(0).cast(series.schema[m].dataType).alias(m + suffix) for m in measures],
    )
    shifted = series.select(
        add_years(date_col, years).alias(date_col),
        *[F.lit(0).cast(series.schema[m].dataType).alias(m) for m in measures],
        *[F.col(m).alias(m + suffix) for m in measures],
    )
    out_cols = [c for m in measures for c in (m, m + suffix)]
    return (
        current.unionByName(shifted)
        .groupBy(date_col)
        .agg(*[F.sum(c).cast(series.schema[c.removesuffix(suffix)].dataType).alias(c) for c in out_cols])
    )


def yoy_daily_sales(order_lines: DataFrame) -> DataFrame:
    """Daily post-cancel GMV and orders beside the figures of the same date a year earlier.

    Rows run one year past the last order; a day with no GMV counts 0.
    """
    daily = daily_sales(order_lines).select(
        "created_at",
        F.coalesce(F.col("gmv"), F.lit(0).cast(MONEY)).alias("gmv"),
        F.col("orders"),
    )
    aligned = period_shift_align(daily, "created_at", ["gmv", "orders"])
    return aligned.select(
        "created_at", "gmv", "gmv_last_year", "orders", F.col("orders_last_year")
    ).orderBy("created_at")


def weekly_monthly_sales(order_lines: DataFrame) -> DataFrame:
    """Post-cancel GMV and distinct orders per Saturday week and per month.

    Both grains come out of one aggregation: each line is tagged with its week
    and its month, so the lines are read and shuffled once.
    """
    lines = post_cancel_lines(order_lines).withColumn("_d", utc_date("created_at"))
    periods = F.array(
        F.struct(F.lit("week").alias("grain"), saturday_week("_d").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start("_d").alias("period_start")),
    )
    return (
        lines.select(F.inline(periods), "order_id", "gmv")
        .groupBy("grain", "period_start")
        .agg(
            F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def cumulative_gmv_by_year(order_lines: DataFrame) -> DataFrame:
    """Running post-cancel GMV and orders within each calendar year, day by day.

    The running sums are windows over the daily series (one row per day),
    partitioned by year.
    """
    daily = daily_sales(order_lines).select(
        "created_at",
        F.year("created_at").alias("year"),
        F.coalesce(F.col("gmv"), F.lit(0).cast(MONEY)).alias("gmv"),
        "orders",
    )
    w = Window.partitionBy("year").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "created_at",
        F.col("year").cast("int").alias("year"),
        F.sum("gmv").over(w).cast("decimal(38,2)").alias("cumulative_gmv"),
        F.sum("orders").over(w).cast("long").alias("cumulative_orders"),
    )


def seller_monthly_gmv(order_lines: DataFrame) -> DataFrame:
    """Post-cancel GMV per (month, seller) over lines with a GMV."""
    return (
        post_cancel_lines(order_lines)
        .where(F.col("gmv").isNotNull())
        .groupBy(month_start(utc_date("created_at")).alias("month"), "seller_id")
        .agg(F.sum("gmv").cast(MONEY).alias("gmv"))
    )


def seller_gmv_share(order_lines: DataFrame) -> DataFrame:
    """Each seller's share of the month's post-cancel GMV.

    Month totals hold one row per month, a bound set by the calendar rather
    than by the data volume, so they are broadcast to the seller rows.
    """
    per_seller = seller_monthly_gmv(order_lines)
    totals = per_seller.groupBy("month").agg(F.sum("gmv").cast(MONEY).alias("month_gmv"))
    return per_seller.join(F.broadcast(totals), "month").select(
        "month",
        "seller_id",
        "gmv",
        "month_gmv",
        F.when(F.col("month_gmv") != 0, F.col("gmv").cast("double") / F.col("month_gmv").cast("double")).alias(
            "share"
        ),
    )


def seller_monthly_rank(order_lines: DataFrame, reuse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rank of each seller by monthly post-cancel GMV; ties share a rank, gaps follow.

    Sellers are dealt to tasks by ranges of (month, GMV), so a month with
    very many sellers is ranked by several tasks; the sellers of the ranges
    before it are added to each rank. `reuse` writes the dealt rows once (for
    example `session.materialize`), so that both steps see the same ranges.
    """
    by_gmv = F.col("gmv").desc_nulls_last()
    dealt = reuse(
        seller_monthly_gmv(order_lines)
        .repartitionByRange("month", by_gmv)
        .withColumn("range", F.spark_partition_id())
    )
    # One row per month and range.
    ranges = dealt.groupBy("month", "range").agg(F.count(F.lit(1)).alias("sellers"))
    earlier = Window.partitionBy("month").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("month", "range", F.coalesce(F.sum("sellers").over(earlier), F.lit(0)).alias("before"))
    rank = F.rank().over(Window.partitionBy("month", "range").orderBy(by_gmv))
    return dealt.withColumn("rank", rank).join(before, ["month", "range"]).select(
        "month", "seller_id", "gmv", (F.col("rank") + F.col("before")).cast("int").alias("rank")
    )


def record_day_comparison(order_lines: DataFrame) -> DataFrame:
    """Each day's post-cancel GMV beside the best day's GMV and date (earliest if tied).

    The record is a one-row scalar subquery over the daily series, so no join
    is needed to put it on every row.
    """
    daily = daily_sales(order_lines).where(F.col("gmv").isNotNull())
    record = daily.agg(
        F.min_by(
            F.struct(F.col("gmv").alias("gmv"), F.col("created_at").alias("day")),
            F.struct((-F.col("gmv")).alias("g"), F.col("created_at")),
        )
    ).scalar()
    return daily.select(
        "created_at",
        "gmv",
        record.getField("gmv").cast(MONEY).alias("record_gmv"),
        record.getField("day").alias("record_date"),
        F.when(
            record.getField("gmv") != 0,
            F.col("gmv").cast("double") / record.getField("gmv").cast("double"),
        ).alias("ratio"),
    )


def daily_sales_gapless(order_lines: DataFrame) -> DataFrame:
    """Daily post-cancel GMV and orders for every day from the first to the last order day.

    The calendar is generated from the span of current lines (one row per
    day), then joined to the daily figures; empty days are 0.
    """
    current = current_order_lines(order_lines).withColumn("_d", utc_date("created_at"))
    flagged = current.withColumn("_post", is_post_cancel())
    span = flagged.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("created_at")
    )
    daily = (
        flagged.where(F.col("_post"))
        .groupBy(F.col("_d").alias("created_at"))
        .agg(F.sum("gmv").alias("gmv"), F.count_distinct("order_id").alias("orders"))
    )
    return calendar.join(daily, "created_at", "left").select(
        "created_at",
        F.coalesce(F.col("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


def hourly_orders_gapless(order_lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct orders and paid orders in every UTC hour of the session period.

    The period bounds are scalar subqueries over the session dates; the order
    lines are reduced to one row per (hour, order) before counting, so no
    distinct aggregate has to expand the rows.
    """
    days = sessions.select(parse_yyyymmdd("date").alias("d"))
    lo = days.agg(F.min("d")).scalar()
    hi = days.agg(F.max("d")).scalar()
    lines = current_order_lines(order_lines).withColumn("_d", utc_date("created_at"))
    per_order = (
        lines.where((F.col("_d") >= lo) & (F.col("_d") <= hi))
        .groupBy(utc_hour_start("created_at").alias("hour_start"), "order_id")
        .agg(F.max((F.col("order_status") == PAID).cast("int")).alias("_paid"))
    )
    per_hour = per_order.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("_paid", F.lit(0))).alias("paid_orders")
    )
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    hours = bounds.select(
        F.explode(
            F.sequence(
                date_start_timestamp("lo"),
                date_start_timestamp(F.date_add("hi", 1)) - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    )
    return hours.join(per_hour, "hour_start", "left").select(
        "hour_start",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("paid_orders", F.lit(0)).cast("long").alias("paid_orders"),
    )


def order_basket_stats(order_lines: DataFrame) -> DataFrame:
    """Monthly number of post-cancel orders with their mean line count and value."""
    baskets = (
        post_cancel_lines(order_lines)
        .groupBy("order_id")
        .agg(
            F.count_distinct("order_product_id").alias("n_lines"),
            F.coalesce(F.sum("gmv"), F.lit(0)).alias("value"),
            F.min("created_at").alias("first_at"),
        )
    )
    return baskets.groupBy(month_start(utc_date("first_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("n_lines").cast("double")).alias("avg_lines"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
    )


def top_listing_per_seller(order_lines: DataFrame) -> DataFrame:
    """Each seller's listing with the greatest post-cancel GMV (ties: smallest sku).

    The pick is an aggregate (`min_by`), not a window, so a seller holding a
    large share of all listings is reduced map-side instead of in one task.
    """
    per_listing = (
        post_cancel_lines(order_lines)
        .where(F.col("gmv").isNotNull())
        .groupBy("seller_id", "product_sku")
        .agg(F.sum("gmv").cast(MONEY).alias("gmv"), F.count_distinct("order_product_id").alias("n_lines"))
    )
    best = per_listing.groupBy("seller_id").agg(
        F.min_by(
            F.struct("product_sku", "gmv", "n_lines"),
            F.struct((-F.col("gmv")).alias("g"), F.col("product_sku")),
        ).alias("best")
    )
    return best.select("seller_id", "best.product_sku", "best.gmv", "best.n_lines")


def delivery_price_quantiles_approx(order_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of delivery price per carrier and order month.

    Deciles come from Spark's mergeable quantile sketch (relative rank error
    `1 / accuracy`); the minimum and maximum are exact aggregates.
    """
    lines = current_order_lines(order_lines).where(F.col("delivery_price").isNotNull())
    inner = [i / 10 for i in range(1, 10)]
    grouped = lines.groupBy("delivery_provider", month_start(utc_date("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("delivery_price").alias("_lo"),
        F.max("delivery_price").alias("_hi"),
        F.percentile_approx("delivery_price", inner, accuracy).alias("_mid"),
    )
    return grouped.select(
        "delivery_provider",
        "month",
        "n",
        F.concat(F.array("_lo"), F.col("_mid").cast("array<decimal(18,2)>"), F.array("_hi")).alias("quantiles"),
    )


def time_to_first_sale_curve(products: DataFrame, order_lines: DataFrame, max_days: int = 60) -> DataFrame:
    """For each threshold of 1..max_days days, listings whose first sale came within it.

    The first sale of a sku is the earliest current post-cancel line; the
    threshold counts are a histogram of per-sku lags (see `threshold_curve`).
    """
    first_sale = (
        post_cancel_lines(order_lines)
        .groupBy(F.col("product_sku").alias("sku"))
        .agg(F.min("created_at").alias("_first_sale"))
    )
    lags = products.select("sku", "created_at").join(first_sale, "sku", "left").select(
        "sku", F.datediff(utc_date("_first_sale"), utc_date("created_at")).alias("diff")
    )
    return threshold_curve(lags, "sku", "diff", range(1, max_days + 1))


def gmv_restatement(order_lines: DataFrame) -> DataFrame:
    """How the post-cancel GMV of each order month changes in the weeks after the order.

    After `w` weeks a line stands as its latest version up to then. Each
    version therefore adds the difference to the version before it, in the
    week it takes effect, and a running sum over the weeks gives the month's
    figure: one pass over the versions, however many weeks are reported. A
    repeated row differs from its copy by nothing. Weeks that later versions
    could still change are left out.
    """
    week = F.lit(7 * MICROS_PER_DAY)
    line = Window.partitionBy("order_product_id")
    standing = F.when(is_post_cancel(), F.coalesce("gmv", F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
    versions = order_lines.select(
        "order_product_id",
        "updated_at",
        F.max_by("created_at", "updated_at").over(line).alias("ordered_at"),
        standing.alias("standing"),
    )
    before = F.lag("standing", 1, 0).over(line.orderBy("updated_at"))
    waited = F.unix_micros("updated_at") - F.unix_micros("ordered_at")
    changes = (
        versions.select(
            month_start(utc_date("ordered_at")).alias("order_month"),
            F.greatest(F.ceil(waited / week), F.lit(1)).cast("int").alias("weeks_since"),
            (F.col("standing") - before).alias("change"),
        )
        .groupBy("order_month", "weeks_since")
        .agg(F.sum("change").alias("change"))
    )
    last_update = order_lines.agg(F.max(F.unix_micros("updated_at"))).scalar()
    month_end = F.unix_micros(date_start_timestamp(F.add_months("order_month", 1)))
    settled = F.floor((last_update - month_end) / week).cast("int")
    calendar = (
        changes.select("order_month")
        .distinct()
        .select("order_month", settled.alias("settled"))
        .where("settled >= 1")
        .select("order_month", F.explode(F.sequence(F.lit(1), "settled")).alias("weeks_since"))
    )
    # One row per month and week from here on.
    weeks = Window.partitionBy("order_month").orderBy("weeks_since")
    figures = calendar.join(changes, ["order_month", "weeks_since"], "left").select(
        "order_month", "weeks_since", F.sum(F.coalesce("change", F.lit(0))).over(weeks).cast(MONEY).alias("gmv")
    )
    first = F.first("gmv").over(weeks).cast("double")
    return figures.withColumn("retained", F.when(first != 0, F.col("gmv").cast("double") / first))


def seller_ramp_up(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Sellers' sales by whole months since their first listing.

    A seller counts for the months that lie wholly within the time the order
    lines cover. Sellers with the same first and last such month are counted
    together before the months are listed, so that step does not grow with
    the number of sellers.
    """
    current = current_order_lines(order_lines)
    span = current.agg(F.struct(F.min("created_at").alias("from"), F.max("created_at").alias("to"))).scalar()
    starts = (
        products.groupBy("seller_id")
        .agg(F.min("created_at").alias("start"))
        .select("seller_id", "start", span.getField("from").alias("from"), span.getField("to").alias("to"))
    )
    reached = whole_months("from", "start")
    first_month = F.when(months_later("start", reached) >= F.col("from"), reached).otherwise(reached + 1)
    observed = starts.select(
        "seller_id",
        "start",
        F.greatest(first_month, F.lit(0)).alias("first_month"),
        (whole_months("to", "start") - 1).alias("last_month"),
    ).where("first_month <= last_month")
    sellers = (
        observed.groupBy("first_month", "last_month")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.explode(F.sequence("first_month", "last_month")).alias("month_no"), "n")
        .groupBy("month_no")
        .agg(F.sum("n").alias("sellers"))
    )
    sales = (
        current.where(is_post_cancel())
        .select("seller_id", "created_at", "gmv")
        .join(observed, "seller_id")
        .select("seller_id", "first_month", "last_month", whole_months("created_at", "start").alias("month_no"), "gmv")
        .where("month_no between first_month and last_month")
        .groupBy("month_no", "seller_id")
        .agg(F.sum("gmv").alias("gmv"))
        .groupBy("month_no")
        .agg(F.count(F.lit(1)).alias("active_sellers"), F.sum("gmv").alias("gmv"))
    )
    gmv = F.coalesce("gmv", F.lit(0)).cast(MONEY)
    return sellers.join(sales, "month_no", "left").select(
        "month_no",
        "sellers",
        F.coalesce("active_sellers", F.lit(0)).cast("long").alias("active_sellers"),
        gmv.alias("gmv"),
        (gmv.cast("double") / F.col("sellers")).alias("gmv_per_seller"),
    )
