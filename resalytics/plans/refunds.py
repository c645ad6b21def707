"""Refund analysis: who is held responsible, and refunds that suggest a bypass.

A *bypass* is a sale agreed on the marketplace and then finished outside it:
the buyer or seller asks for a refund, and the product leaves sale right
after the order without being listed again. Refunds are matched to the
current post-cancel order line of the same order number and sku, and to the
catalogue listing of that sku.

Every stage is a join on (order number, sku), sku or user id, plus
aggregations; no stage materialises more than one row per refund and line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalytics.functions.dates import month_start, parse_dmy, utc_date
from resalytics.operators.components import connected_components
from resalytics.operators.orders import current_order_lines, post_cancel_lines
from resalytics.plans.catalogue import product_last_update, with_relisted

# Refund reasons in scope, matched exactly (case, accents and spaces count).
IN_SCOPE_REASONS = (
    "Rétractation avant expédition",
    "Livraison impossible",
    "Rétractation / Indispo",
    "Dégradation avant expédition",
)
# Responsible parties (lower case) that are never a marketplace user.
EXCLUDED_PARTIES = ("plateforme", "transporteur")
BUYER_PARTY = "client"
SELLER_PARTY = "vendeur"
# Exact party labels that define the activity role of a ratio group.
BUYER_LABEL = "CLIENT"
SELLER_LABEL = "VENDEUR"
SOLD_OUT_MAX_LAG = 1
REMOVED_MAX_LAG = 15
MIN_ACTIVITY = 2
MIN_RATIO = 0.3


def in_scope(refunds: DataFrame, reasons: Sequence[str], excluded_parties: Sequence[str]) -> DataFrame:
    """Refunds with an in-scope reason and a named, non-excluded responsible party."""
    respo = F.lower(F.col("respo"))
    return refunds.where(
        F.col("respo").isNotNull() & ~respo.isin(*excluded_parties) & F.col("type").isin(*reasons)
    )


def party() -> Column:
    respo = F.lower(F.col("respo"))
    return F.when(respo == BUYER_PARTY, F.lit("buyer")).when(respo == SELLER_PARTY, F.lit("seller"))


def matched_refunds(
    refunds: DataFrame,
    order_lines: DataFrame,
    reasons: Sequence[str] = IN_SCOPE_REASONS,
    excluded_parties: Sequence[str] = EXCLUDED_PARTIES,
) -> DataFrame:
    """Distinct in-scope refunds left-joined to the current post-cancel line they refund.

    Adds `party`, `user_id` (buyer or seller of the line, by party),
    `order_product_id`, `gmv` and `order_date` of the line.
    """
    lines = post_cancel_lines(order_lines).select(
        F.col("order_number"),
        F.col("product_sku").alias("sku"),
        "order_product_id",
        "customer_id",
        "seller_id",
        "gmv",
        utc_date("created_at").alias("order_date"),
    )
    scoped = in_scope(refunds, reasons, excluded_parties).distinct()
    joined = scoped.join(lines, ["order_number", "sku"], "left")
    respo = F.lower(F.col("respo"))
    return joined.select(
        *refunds.columns,
        party().alias("party"),
        F.when(respo == BUYER_PARTY, F.col("customer_id"))
        .when(respo == SELLER_PARTY, F.col("seller_id"))
        .alias("user_id"),
        "order_product_id",
        "gmv",
        "order_date",
    )


def refund_responsibility(
    refunds: DataFrame,
    order_lines: DataFrame,
    reasons: Sequence[str] = IN_SCOPE_REASONS,
    excluded_parties: Sequence[str] = EXCLUDED_PARTIES,
) -> DataFrame:
    """In-scope refunds with the responsible party and the user held responsible."""
    return (
        matched_refunds(refunds, order_lines, reasons, excluded_parties)
        .select("order_number", "sku", "type", "respo", "party", "user_id")
        .distinct()
    )


def _flag_rows(
    refunds: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_history: DataFrame,
    reasons: Sequence[str],
    excluded_parties: Sequence[str],
) -> DataFrame:
    """Matched refunds with product, last update, lag, relisting and bypass flag."""
    catalogue = with_relisted(products).select("sku", "product_id", "status", "relisted")
    last_update = product_last_update(product_history).select("product_id", "last_status_update_date")
    rows = (
        matched_refunds(refunds, order_lines, reasons, excluded_parties)
        .join(catalogue, "sku", "left")
        .join(last_update, "product_id", "left")
    )
    lag = F.datediff(utc_date("last_status_update_date"), F.col("order_date"))
    left_sale_soon = ((F.col("status") == "sold_out") & (lag < SOLD_OUT_MAX_LAG)) | (
        (F.col("status") == "removed_by_seller") & (lag < REMOVED_MAX_LAG)
    )
    # A sku the catalogue does not know has no later listing.
    rows = rows.withColumn("relisted", F.coalesce("relisted", F.lit(False)))
    bypass = F.coalesce(~F.col("relisted") & left_sale_soon, F.lit(False))
    return rows.select(
        "*",
        lag.cast("int").alias("lag_days"),
        parse_dmy("date").alias("refund_date"),
        bypass.alias("bypass"),
    )


def refund_bypass_flags(
    refunds: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_history: DataFrame,
    reasons: Sequence[str] = IN_SCOPE_REASONS,
    excluded_parties: Sequence[str] = EXCLUDED_PARTIES,
) -> DataFrame:
    """For each in-scope refund: whether the product left sale soon after the order, never relisted."""
    return (
        _flag_rows(refunds, order_lines, products, product_history, reasons, excluded_parties)
        .select(
            "order_number",
            "sku",
            "type",
            "respo",
            "user_id",
            "product_id",
            "status",
            "order_date",
            "refund_date",
            "lag_days",
            "relisted",
            "bypass",
        )
        .distinct()
    )


def user_activity(order_lines: DataFrame) -> DataFrame:
    """All-time distinct current post-cancel lines each user bought and sold.

    Each line yields one (buyer) row and one (seller) row, so both counts
    come from a single partially aggregated pass, even for a seller holding a
    large share of all lines.
    """
    roles = F.array(
        F.struct(F.col("customer_id").alias("user_id"), F.lit(1).alias("b"), F.lit(0).alias("s")),
        F.struct(F.col("seller_id").alias("user_id"), F.lit(0).alias("b"), F.lit(1).alias("s")),
    )
    return (
        post_cancel_lines(order_lines)
        .select("order_product_id", F.inline(roles))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("b").cast("long").alias("nb_products_bought"),
            F.sum("s").cast("long").alias("nb_products_sold"),
        )
    )


def bypass_ratio(
    refunds: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_history: DataFrame,
    reasons: Sequence[str] = IN_SCOPE_REASONS,
    excluded_parties: Sequence[str] = EXCLUDED_PARTIES,
) -> DataFrame:
    """Per reason, party text and user: flagged refund cases over the user's activity in that role.

    Ratios are per reason and never pooled across reasons.
    """
    rows = _flag_rows(refunds, order_lines, products, product_history, reasons, excluded_parties)
    return _ratio_from(rows.where(F.col("user_id").isNotNull()), user_activity(order_lines))


def _ratio_from(rows: DataFrame, activity: DataFrame) -> DataFrame:
    group = ["type", "respo", "user_id"]
    per_case = (
        rows.select(*group, "order_number", "sku", "order_product_id", "gmv", "bypass")
        .distinct()
        .groupBy(*group, "order_number", "sku")
        .agg(F.max(F.col("bypass").cast("int")).alias("_flagged"), F.sum("gmv").alias("_gmv"))
    )
    per_group = per_case.groupBy(*group).agg(
        F.sum("_flagged").cast("long").alias("nb_remb_cases"),
        F.sum("_gmv").cast("decimal(28,2)").alias("gmv"),
    )
    respo = F.lower(F.col("respo"))
    divisor = F.when(respo == BUYER_PARTY, F.col("nb_products_bought")).when(
        respo == SELLER_PARTY, F.col("nb_products_sold")
    )
    return per_group.join(activity, "user_id", "left").select(
        "type",
        "respo",
        "user_id",
        F.when(F.col("respo") == BUYER_LABEL, F.col("nb_products_bought"))
        .when(F.col("respo") == SELLER_LABEL, F.col("nb_products_sold"))
        .cast("long")
        .alias("user_activity"),
        "nb_remb_cases",
        F.when(divisor > 0, F.col("nb_remb_cases") / divisor).cast("double").alias("ratio"),
        "gmv",
    )


def bypass_suspects(
    refunds: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_history: DataFrame,
    reasons: Sequence[str] = IN_SCOPE_REASONS,
    excluded_parties: Sequence[str] = EXCLUDED_PARTIES,
    min_activity: int = MIN_ACTIVITY,
    min_ratio: float = MIN_RATIO,
    reuse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Suspect users with every product they had refunded in scope, in either role.

    A (reason, party, user) group is suspect when the party is exactly the
    buyer or seller label, the user's activity in that role reaches
    `min_activity` and the flagged share reaches `min_ratio`. Both the ratios
    and the product list start from the flagged refunds; `reuse` is applied to
    them once (for example `session.materialize`).
    """
    rows = reuse(
        _flag_rows(refunds, order_lines, products, product_history, reasons, excluded_parties)
        .where(F.col("user_id").isNotNull())
        .select("type", "respo", "user_id", "order_number", "sku", "order_product_id", "gmv", "bypass", "product_id")
    )
    ratios = _ratio_from(rows, user_activity(order_lines))
    suspects = (
        ratios.where(
            F.col("respo").isin(BUYER_LABEL, SELLER_LABEL)
            & (F.col("user_activity") >= min_activity)
            & (F.col("ratio") >= min_ratio)
        )
        .select(
            "user_id",
            F.when(F.col("respo") == BUYER_LABEL, F.lit("buyer")).otherwise(F.lit("seller")).alias("buyer_seller"),
        )
        .distinct()
    )
    refunded = rows.select("user_id", "product_id").distinct()
    return suspects.join(refunded, "user_id").select("user_id", "product_id", "buyer_seller").distinct()


def refund_rate_by_reason_monthly(refunds: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Monthly refunded lines and amounts per reason, against all lines ordered that month."""
    lines = current_order_lines(order_lines).select(
        "order_number",
        F.col("product_sku").alias("sku"),
        "order_product_id",
        month_start(utc_date("created_at")).alias("month"),
    )
    matched = refunds.distinct().join(lines, ["order_number", "sku"])
    keys = ["month", "type"]
    amounts = (
        matched.select(*keys, *refunds.columns).distinct().groupBy(*keys).agg(
            F.sum("amount").cast("decimal(28,2)").alias("refunded_amount")
        )
    )
    refunded_lines = (
        matched.select(*keys, "order_product_id").distinct().groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_refunded_lines")
        )
    )
    month_lines = lines.groupBy("month").agg(F.count(F.lit(1)).alias("_month_lines"))
    return (
        refunded_lines.join(amounts, keys)
        .join(F.broadcast(month_lines), "month")
        .select(
            "month",
            "type",
            F.col("n_refunded_lines").cast("long").alias("n_refunded_lines"),
            "refunded_amount",
            (F.col("n_refunded_lines") / F.col("_month_lines")).cast("double").alias("share"),
        )
    )


def validate_refund_dates(refunds: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every distinct refund with its parsed date and the first problem found, if any."""
    first_order = (
        current_order_lines(order_lines)
        .groupBy("order_number", F.col("product_sku").alias("sku"))
        .agg(F.min("created_at").alias("_first_at"))
    )
    rows = refunds.distinct().join(first_order, ["order_number", "sku"], "left")
    refund_date = parse_dmy("date")
    problem = (
        F.when(F.col("date").isNull() | (F.trim(F.col("date")) == ""), F.lit("missing"))
        .when(refund_date.isNull(), F.lit("bad_format"))
        .when(F.col("_first_at").isNull(), F.lit("unknown_order"))
        .when(refund_date < utc_date("_first_at"), F.lit("before_order"))
    )
    return rows.select(*refunds.columns, refund_date.alias("refund_date"), problem.alias("problem"))


def repeat_trade_pairs(order_lines: DataFrame, refunds: DataFrame, min_orders: int = 2) -> DataFrame:
    """Buyer and seller pairs trading in several orders, with their refunded lines."""
    refunded = (
        refunds.select("order_number", F.col("sku").alias("product_sku")).distinct().withColumn("_refunded", F.lit(1))
    )
    lines = (
        post_cancel_lines(order_lines)
        .where(F.col("customer_id").isNotNull())
        .join(refunded, ["order_number", "product_sku"], "left")
        .select("customer_id", "seller_id", "order_id", "order_product_id", "created_at", "_refunded")
    )
    pairs = lines.groupBy("customer_id", "seller_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.coalesce("_refunded", F.lit(0))).cast("long").alias("n_refunded"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    return pairs.where(F.col("n_orders") >= min_orders).select(
        "customer_id", "seller_id", "n_orders", "n_lines", "n_refunded", "first_order_at", "last_order_at"
    )


def refund_trade_components(
    order_lines: DataFrame,
    refunds: DataFrame,
    reasons: Sequence[str] = IN_SCOPE_REASONS,
    excluded_parties: Sequence[str] = EXCLUDED_PARTIES,
) -> DataFrame:
    """Users grouped into connected sets by refunded trades.

    Each current post-cancel line with an in-scope refund (same order number
    and sku) links its buyer and its seller; the sets of users joined by such
    links can reveal rings trading among themselves and refunding. Returns
    one row per linked user: `component_id`, the smallest user id of the set,
    and `component_size`, the number of users in it.
    """
    refunded = in_scope(refunds, reasons, excluded_parties).select("order_number", "sku").distinct()
    trades = post_cancel_lines(order_lines).select(
        "order_number", F.col("product_sku").alias("sku"), F.col("customer_id").alias("src"), F.col("seller_id").alias("dst")
    )
    edges = trades.join(refunded, ["order_number", "sku"], "left_semi").select("src", "dst")
    members = connected_components(edges).select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))
    sizes = members.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component_id").select("user_id", "component_id", "component_size")
