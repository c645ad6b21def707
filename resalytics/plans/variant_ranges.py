"""How sure the GMV per visitor of each experiment variant is, by bootstrap.

The range of a mean is what it would be if as many visitors were drawn anew,
many times over. Drawing a visitor with replacement gives it a weight that
follows a Poisson distribution, so every draw is a weighted sum and all draws
are made in one pass. Visitors of equal value share one weight for all of them
(the sum of Poisson weights is Poisson again): the many who bought nothing are
one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.plans.experiments import (
    DEFAULT_EXPERIMENT_ID,
    VARIANT_LABELS,
    experiment_order_lines,
    exposed_hits,
    first_touch_from_exposures,
    intraday_hits,
)
from resalytics.session import materialize

DRAWS = 4000
TAILS = (0.025, 0.975)


def redraw_means(values: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Means of each group of `values` (`group`, `value`, `n` times) in `draws` samples, as `group`, `draw`, `mean`."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for group, rows in batch.groupby("group"):
                weight, total = np.zeros(draws), np.zeros(draws)
                for value, n in zip(rows["value"], rows["n"]):
                    drawn = random.poisson(n, draws)
                    weight += drawn
                    total += value * drawn
                yield pd.DataFrame({"group": group, "draw": np.arange(draws), "weight": weight, "total": total})

    parts = values.select("group", "value", "n").mapInPandas(weigh, "group string, draw int, weight double, total double")
    return parts.groupBy("group", "draw").agg(
        F.try_divide(F.sum("total"), F.sum("weight")).alias("mean")
    )


def variant_gmv_ranges(
    sessions: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    experiment_id: str = DEFAULT_EXPERIMENT_ID,
    draws: int = DRAWS,
    reuse: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Per variant: visitors, post-cancel GMV per visitor with its 95 % range, and the same for the difference from Reference."""
    exposures = reuse(exposed_hits(intraday_hits(sessions), experiment_id)).where(F.col("user_type").isNotNull())
    visitor = ["user_type", "fullVisitorId"]
    bought = (
        experiment_order_lines(order_lines, products, sessions)
        .where("is_post_cancel")
        .join(first_touch_from_exposures(exposures).select("order_id", *visitor), "order_id")
        .groupBy(*visitor)
        .agg(F.sum("gmv").cast("double").alias("value"))
    )
    values = materialize(
        exposures.select(*visitor)
        .distinct()
        .join(bought, visitor, "left")
        .groupBy(F.col("user_type").alias("group"), F.coalesce("value", F.lit(0.0)).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    means = materialize(redraw_means(values, draws))
    reference = F.col("group") == VARIANT_LABELS["0"]
    base = means.where(reference).select("draw", F.col("mean").alias("base"))
    tails = F.array(*map(F.lit, TAILS))
    ranges = means.join(base, "draw", "left").groupBy("group").agg(
        F.percentile("mean", tails).alias("range"), F.percentile(F.col("mean") - F.col("base"), tails).alias("apart")
    )
    found = values.groupBy("group").agg(
        F.sum("n").alias("visitors"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("gmv_per_visitor")
    )
    difference = F.col("gmv_per_visitor") - found.where(reference).agg(F.max("gmv_per_visitor")).scalar()
    return found.join(ranges, "group").select(
        F.col("group").alias("user_type"),
        "visitors",
        "gmv_per_visitor",
        F.col("range")[0].alias("low"),
        F.col("range")[1].alias("high"),
        F.when(~reference, difference).alias("difference"),
        F.when(~reference, F.col("apart")[0]).alias("difference_low"),
        F.when(~reference, F.col("apart")[1]).alias("difference_high"),
    )
