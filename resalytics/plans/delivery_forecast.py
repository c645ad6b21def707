"""When open shipments will reach their buyer, learned from past ones.

Delivery times are modelled by survival regression (Weibull): a shipment that
is still under way counts as "took longer than this", so slow ones are not left
out while they are waiting. There is one model for shipments waiting for their
pickup and one for those on their way, which counts from the pickup. Both look
at how long earlier shipments of the same seller, driver and carrier took.

The forecast for a shipment is the median of what is left for it, given the
time that has passed already: it never lies in the past.
"""

from __future__ import annotations

import datetime as dt
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalytics.functions.dates import utc_date
from resalytics.operators.orders import current_order_lines
from resalytics.plans.shipping import (
    ACHIEVED_STATUSES,
    DELIVERY,
    FAILED_STATUSES,
    MAX_DELIVERY_WEEKS,
    PICKUP,
    UNASSIGNED,
    ticket_legs,
)
from resalytics.session import materialize

PARTIES = ("seller", "driver", "carrier")
#: So many average shipments are added to a party's own, which keeps parties with few shipments near the average.
PRIOR_SHIPMENTS = 10
#: The shortest time the regression can take: half a day, in weeks.
LEAST_WEEKS = 0.5 / 7


def _weeks(later: Column | str, earlier: Column | str) -> Column:
    return F.datediff(later, earlier) / F.lit(7.0)


def shipments(
    tickets: DataFrame, ticket_history: DataFrame, order_lines: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """One row per delivery ticket as known on the day `as_of`, the last day of the change log unless stated.

    `delivered` is NULL for shipments still open then, `picked_up` for those
    not picked up yet. Canceled and broken ones are left out.
    """
    day = F.lit(as_of) if as_of else ticket_history.agg(utc_date(F.max("date"))).scalar()
    legs = ticket_legs(tickets, ticket_history).withColumnsRenamed({"ordernumber": "order_number", "sku": "product_sku"})
    line = ["order_number", "product_sku"]
    achieved = F.col("shipping_status").isin(*ACHIEVED_STATUSES)
    pickups = (
        legs.where((F.col("shipping_type") == PICKUP) & achieved).groupBy(*line).agg(F.min("effective_date").alias("picked_up"))
    )
    orders = current_order_lines(order_lines).groupBy(*line).agg(
        F.min(F.struct("created_at", F.col("seller_id").alias("seller"), F.col("delivery_provider").alias("carrier"))).alias("of")
    )
    known = legs.where((F.col("shipping_type") == DELIVERY) & ~F.col("shipping_status").isin(*FAILED_STATUSES))
    return (
        known.join(orders, line)
        .join(pickups, line, "left")
        .select(
            "issues_id",
            *line,
            "of.seller",
            F.coalesce("shipper_login", F.lit(UNASSIGNED)).alias("driver"),
            F.coalesce("of.carrier", F.lit("unknown")).alias("carrier"),
            utc_date("of.created_at").alias("ordered"),
            F.when(F.col("picked_up") <= day, F.col("picked_up")).alias("picked_up"),
            F.when(achieved & (F.col("effective_date") <= day), F.col("effective_date")).alias("delivered"),
            day.alias("as_of"),
        )
        .where(F.col("ordered") <= F.col("as_of"))
        .withColumn("picked_up", F.when(F.col("picked_up") >= F.col("ordered"), F.col("picked_up")))
    )


def _with_pace(shipped: DataFrame) -> DataFrame:
    """Add the mean delivery weeks of each party's other shipments, drawn towards the overall mean."""
    took = F.when(F.col("delivered").isNotNull(), _weeks("delivered", "ordered"))
    shipped = shipped.withColumn("took", F.when(took.between(0, MAX_DELIVERY_WEEKS), took))
    overall = shipped.agg(F.avg("took")).scalar()
    own, counted = F.coalesce("took", F.lit(0.0)), F.col("took").isNotNull().cast("int")
    for party in PARTIES:
        sums = shipped.groupBy(party).agg(F.sum("took").alias("sum"), F.count("took").alias("n"))
        pace = (F.coalesce("sum", F.lit(0.0)) - own + PRIOR_SHIPMENTS * overall) / (F.col("n") - counted + PRIOR_SHIPMENTS)
        shipped = shipped.join(sums, party).withColumn(f"{party}_pace", pace).drop("sum", "n")
    return shipped


def _from_stage(shipped: DataFrame, picked_up: bool) -> DataFrame:
    """Weeks from the order, or from the pickup, to the delivery (`closed` 1) or until now (0)."""
    start = "picked_up" if picked_up else "ordered"
    weeks = _weeks(F.coalesce("delivered", "as_of"), start)
    rows = shipped.where(F.col(start).isNotNull()).withColumns(
        {
            "waited": _weeks(start, "ordered"),
            "weeks": F.greatest(weeks, F.lit(LEAST_WEEKS)),
            "closed": F.col("delivered").isNotNull().cast("double"),
        }
    )
    paces = [f"{party}_pace" for party in PARTIES]
    return VectorAssembler(inputCols=[*paces, *["waited"] * picked_up], outputCol="features").transform(rows)


def forecast(shipped: DataFrame) -> DataFrame:
    """Expected delivery of the open rows of `shipped` (see `shipments`), learned from all of them.

    Returns the ticket, the weeks since the order, the whole delivery time
    expected and its day. Shipments that took, or have been open for, longer
    than `MAX_DELIVERY_WEEKS` teach nothing; the latter still get a forecast.
    """
    paced = materialize(_with_pace(shipped))
    expected = []
    for picked_up in (False, True):
        rows = _from_stage(paced, picked_up)
        believed = rows.where(_weeks(F.coalesce("delivered", "as_of"), "ordered").between(0, MAX_DELIVERY_WEEKS))
        waiting = rows.where(F.col("delivered").isNull() & (F.col("picked_up").isNotNull() == F.lit(picked_up)))
        if believed.where("closed = 1").isEmpty():
            continue
        model = AFTSurvivalRegression(labelCol="weeks", censorCol="closed").fit(believed)
        shape, typical = 1 / model.scale, F.col("prediction")
        # The median of a Weibull time that is known to exceed the weeks passed.
        whole = typical * F.pow(F.pow(F.col("weeks") / typical, F.lit(shape)) + log(2), F.lit(1 / shape))
        expected.append(model.transform(waiting).withColumn("expected_weeks", F.col("waited") + whole))
    if not expected:
        expected = [paced.limit(0).withColumn("expected_weeks", F.lit(0.0))]
    columns = [
        "issues_id", "order_number", "product_sku", "as_of", _weeks("as_of", "ordered").alias("weeks_so_far"), "expected_weeks",
        F.date_add("ordered", F.ceil(F.col("expected_weeks") * 7).cast("int")).alias("expected_on"),
    ]
    first, *others = [rows.select(*columns) for rows in expected]
    for rows in others:
        first = first.unionByName(rows)
    return first
