"""Web analytics over session shards: navigation, funnels, audiences, landings.

Session rows carry their hits as an array, so per-session facts (ordered page
sequence, first step hits, landing page) are computed on the row with
higher-order array functions and need no shuffle. Repeated copies of a
session row are removed on narrow derived rows keyed by
(visitor, visit, shard), never by shuffling whole session rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalytics.functions.dates import parse_yyyymmdd, utc_date
from resalytics.operators.orders import PAID, current_order_lines, post_cancel_lines
from resalytics.plans.experiments import PAGE, catalogue_pattern, hit_fields, is_cart, is_product_page

SESSION_ROW = ["fullVisitorId", "visitId", "table_suffix"]
DIRECT = "(none)"
LOOKBACK_SECONDS = 30 * 86_400


def _sorted_pages() -> Column:
    """PAGE hits of a session row as (hitNumber, path) structs in hit order."""
    fields = hit_fields(type="type", n="hitNumber", path="page.pagePathLevel1")
    pages = F.filter(fields, lambda h: h["type"] == PAGE)
    return F.array_sort(F.transform(pages, lambda h: F.struct(h["n"].alias("n"), h["path"].alias("path"))))


def page_transition_counts(sessions: DataFrame) -> DataFrame:
    """Moves from one first-level page path to the next between consecutive PAGE hits.

    Transitions are exploded with their position in the session row, so
    repeated copies of a row collapse in one distinct over narrow rows.
    """
    pages = sessions.select(*SESSION_ROW, "date", _sorted_pages().alias("_p")).where(F.size("_p") >= 2)
    pairs = pages.select(
        *SESSION_ROW,
        "date",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("_p") - 1),
                lambda i: F.struct(
                    F.try_element_at("_p", i)["path"].alias("from_path"),
                    F.try_element_at("_p", i + 1)["path"].alias("to_path"),
                ),
            )
        ).alias("pos", "t"),
    )
    moves = pairs.select(*SESSION_ROW, "date", "pos", "t.from_path", "t.to_path").distinct()
    return moves.groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("fullVisitorId", "visitId", "date")).alias("n_sessions"),
    )


def _first_after(hits: str, predicate, after: Column) -> Column:
    """Smallest hitNumber of a hit matching `predicate` with hitNumber > `after` (NULL if none)."""
    return F.array_min(
        F.transform(F.filter(hits, lambda h: predicate(h) & (h["hitNumber"] > after)), lambda h: h["hitNumber"])
    )


def session_step_funnel(sessions: DataFrame) -> DataFrame:
    """Per day: sessions reaching catalogue, product page, cart and purchase in that order.

    The earliest hit of each step after the previous step's hit decides
    whether an ordered path exists; a session reaches a step if any of its
    rows does.
    """
    pattern = catalogue_pattern()

    def cat(h: Column) -> Column:
        return F.coalesce(h["page"]["pagePathLevel1"].rlike(pattern), F.lit(False))

    def prod(h: Column) -> Column:
        return F.coalesce(is_product_page(h), F.lit(False))

    def cart(h: Column) -> Column:
        return F.coalesce(is_cart(h), F.lit(False))

    def purchase(h: Column) -> Column:
        return h["transaction"]["transactionId"].isNotNull()

    floor = F.lit(-(2**62))
    steps = sessions.select("fullVisitorId", "visitId", "date", "hits").withColumn(
        "_s1", _first_after("hits", cat, floor)
    )
    steps = steps.withColumn("_s2", _first_after("hits", prod, F.col("_s1")))
    steps = steps.withColumn("_s3", _first_after("hits", cart, F.col("_s2")))
    steps = steps.withColumn("_s4", _first_after("hits", purchase, F.col("_s3")))
    per_session = steps.groupBy("fullVisitorId", "visitId", "date").agg(
        *[F.max(F.col(f"_s{k}").isNotNull().cast("int")).alias(f"r{k}") for k in range(1, 5)]
    )
    return per_session.groupBy(parse_yyyymmdd("date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("r1").cast("long").alias("step1_catalogue"),
        F.sum("r2").cast("long").alias("step2_product"),
        F.sum("r3").cast("long").alias("step3_cart"),
        F.sum("r4").cast("long").alias("step4_purchase"),
    )


def daily_unique_visitors_approx(sessions: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Distinct visitors and exact hits per day and content group (NULL is a group).

    Hits of repeated session rows are removed with a distinct on narrow hit
    keys. By default visitors are counted exactly in two aggregations: hits
    per (day, group, visitor), then visitors and hits per (day, group). Both
    combine map-side, so the shuffle carries at most one row per visitor,
    group and day from each task, and no group is ever held whole.

    With `relative_sd` set, visitors come from a HyperLogLog++ sketch instead
    (`approx_count_distinct`). Spark's sketch is dense: every (day, group)
    carries 2^p registers in every task, whatever its size, and in small
    groups a register collision already misses one visitor in ten, so the
    exact count is both tighter and, with many groups, cheaper.
    """
    hits = sessions.select(
        *SESSION_ROW, "date", F.explode("hits").alias("h")
    ).select(
        *SESSION_ROW,
        "date",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.contentGroup.contentGroup5").alias("content_group"),
    ).distinct()
    day = parse_yyyymmdd("date").alias("date")
    if relative_sd is not None:
        return hits.groupBy(day, "content_group").agg(
            F.approx_count_distinct("fullVisitorId", relative_sd).alias("visitors"),
            F.count(F.lit(1)).alias("hits"),
        )
    per_visitor = hits.groupBy(day, "content_group", "fullVisitorId").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("date", "content_group").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("hits")
    )


def landing_page_bounce_rate(sessions: DataFrame) -> DataFrame:
    """Per day and landing path: sessions, single-page sessions and bounce rate."""
    pages = sessions.select(*SESSION_ROW, "date", _sorted_pages().alias("_p"))
    landings = (
        pages.where(F.size("_p") > 0)
        .select(
            *SESSION_ROW,
            "date",
            F.try_element_at("_p", F.lit(1))["path"].alias("landing_path"),
            (F.size("_p") == 1).cast("int").alias("_bounce"),
        )
        .dropDuplicates(SESSION_ROW)
    )
    return landings.groupBy(parse_yyyymmdd("date").alias("date"), "landing_path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_bounce").cast("long").alias("bounces"),
        (F.sum("_bounce") / F.count(F.lit(1))).cast("double").alias("bounce_rate"),
    )


def unattributed_orders(order_lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Paid orders of the session period that no session hit reported."""
    days = sessions.select(parse_yyyymmdd("date").alias("d"))
    lo = days.agg(F.min("d")).scalar()
    hi = days.agg(F.max("d")).scalar()
    reported = (
        sessions.select(F.explode("hits.transaction.transactionId").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    lines = current_order_lines(order_lines).withColumn("_d", utc_date("created_at"))
    paid = lines.where((F.col("order_status") == PAID) & F.col("_d").between(lo, hi))
    return (
        paid.join(reported, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.count_distinct("order_product_id").alias("n_lines"),
            F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        )
    )


def reported_orders(sessions: DataFrame) -> DataFrame:
    """One row per order id that a session row reports in a transaction hit."""
    order_ids = F.array_distinct(F.array_compact("hits.transaction.transactionId"))
    return sessions.select("fullVisitorId", "visitId", "visitStartTime", F.explode(order_ids).alias("order_id"))


def last_sourced_visit(orders: DataFrame, visits: DataFrame, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Add to each order the `medium` of its visitor's latest sourced visit within `lookback` seconds before it.

    Orders and visits are laid on one time line per visitor, where a running
    "last visit so far" answers every order in a single sort. The time line is
    cut into stretches of the lookback's length, and a visit also appears in
    the stretch after its own, so that one busy visitor spreads over many tasks.
    """
    stretch = F.floor(F.col("visitStartTime") / F.lit(lookback))
    visit = F.struct("visitStartTime", "visitId", "medium")
    seen = visits.select(
        "fullVisitorId",
        F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
        "visitStartTime",
        F.lit(0).alias("is_order"),
        "visitId",
        visit.alias("visit"),
    )
    bought = orders.select("*", stretch.alias("stretch"), F.lit(1).alias("is_order"))
    so_far = (
        Window.partitionBy("fullVisitorId", "stretch")
        .orderBy("visitStartTime", "is_order", "visitId")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = F.last("visit", ignorenulls=True).over(so_far)
    in_time = F.col("last.visitStartTime") >= F.col("visitStartTime") - lookback
    return (
        bought.unionByName(seen, allowMissingColumns=True)
        .withColumn("last", last)
        .where("is_order = 1")
        .select(*orders.columns, F.when(in_time, F.col("last.medium")).alias("medium"))
    )


def web_orders(sessions: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders with post-cancel lines that a session reports: the earliest such session, the order's day and its GMV."""
    totals = (
        post_cancel_lines(order_lines)
        .groupBy("order_id")
        .agg(utc_date(F.min("created_at")).alias("created_at"), F.sum("gmv").alias("gmv"))
    )
    first = F.min(F.struct("visitStartTime", "fullVisitorId", "visitId")).alias("first")
    orders = reported_orders(sessions).groupBy("order_id").agg(first).join(totals, "order_id")
    return orders.select("first.*", "created_at", "gmv")


def channel_sales_attribution(sessions: DataFrame, session_sources: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and GMV per day, credited to the traffic source that last brought the visitor.

    An order belongs to the earliest session that reports it. The latest
    session of that visitor in the thirty days up to then that came from a
    known source gets the whole order; without one it counts as direct.
    """
    sourced = session_sources.where(F.col("medium") != DIRECT).select("fullVisitorId", "visitId", "medium").distinct()
    visits = sessions.select("fullVisitorId", "visitId", "visitStartTime").join(sourced, ["fullVisitorId", "visitId"])
    credited = last_sourced_visit(web_orders(sessions, order_lines), visits)
    return credited.groupBy("created_at", F.coalesce("medium", F.lit(DIRECT)).alias("medium")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(28,2)").alias("gmv")
    )
