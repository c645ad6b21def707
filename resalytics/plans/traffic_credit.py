"""Credit for web orders by what would be lost without a traffic source.

The visits of a visitor form journeys that end with an order or with the last
visit. How often one medium follows another makes a Markov chain; the orders
that it loses once a medium leads nowhere are the medium's removal effect.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalytics.plans.web import DIRECT, web_orders

#: The chain is solved as a dense matrix of this many media at most (128 MB); there are usually a few dozen.
MAX_MEDIA = 4_000


def journey_moves(sessions: DataFrame, session_sources: DataFrame, orders: DataFrame) -> DataFrame:
    """How often journeys move from one medium to the next: one row per kind of move with its number `n`.

    `came_from` is NULL for a journey's start and `went_to` for its end, where
    `ordered` tells how it ended. `orders` comes from `web_orders`.
    """
    visit = ["fullVisitorId", "visitId"]
    sources = session_sources.groupBy(*visit).agg(F.min("medium").alias("medium"))
    buying = orders.select(*visit).distinct().withColumn("ordered", F.lit(True))
    visits = (
        sessions.groupBy(*visit)
        .agg(F.min("visitStartTime").alias("at"))
        .join(sources, visit, "left")
        .join(buying, visit, "left")
        .select(
            *visit, "at", F.coalesce("medium", F.lit(DIRECT)).alias("medium"), F.coalesce("ordered", F.lit(False)).alias("ordered")
        )
    )
    in_turn = Window.partitionBy("fullVisitorId").orderBy("at", "visitId")
    came_from = F.when(~F.lag("ordered").over(in_turn), F.lag("medium").over(in_turn))
    is_last = F.lead("at").over(in_turn).isNull()
    nowhere = F.lit(None).cast("string")
    arrival = F.struct(F.col("came_from"), F.col("medium").alias("went_to"), F.lit(False).alias("ordered"))
    end = F.struct(F.col("medium").alias("came_from"), nowhere.alias("went_to"), F.col("ordered"))
    moves = F.when(F.col("ordered") | F.col("is_last"), F.array(arrival, end)).otherwise(F.array(arrival))
    return (
        visits.withColumns({"came_from": came_from, "is_last": is_last})
        .select(F.inline(moves))
        .groupBy("came_from", "went_to", "ordered")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Removal effect of every medium, and its share of their sum; both missing if no journey ends with an order."""
    media = sorted(moves["went_to"].dropna().unique())
    if len(media) > MAX_MEDIA:
        raise ValueError(f"{len(media)} media, more than {MAX_MEDIA}: group rare ones first")
    place = {medium: i for i, medium in enumerate(media)}
    size = len(media)
    # The row after the last medium is the start; the columns after it are an order and the end without one.
    counts = np.zeros((size + 1, size + 2))
    for source, target, ordered, n in moves[["came_from", "went_to", "ordered", "n"]].itertuples(index=False):
        row = size if pd.isna(source) else place[source]
        column = place[target] if not pd.isna(target) else size if ordered else size + 1
        counts[row, column] += n
    chance = counts / counts.sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(size) - chance[:size, :size])  # expected visits to each medium from each medium
    order_from = visits @ chance[:size, size]
    order = chance[size, :size] @ order_from
    if order == 0:
        return pd.DataFrame({"medium": media, "removal_effect": None, "share": None})
    ever_visited = chance[size, :size] @ visits / np.diag(visits)
    effect = ever_visited * order_from / order
    return pd.DataFrame({"medium": media, "removal_effect": effect, "share": effect / effect.sum()})


def channel_removal_credit(
    sessions: DataFrame, session_sources: DataFrame, order_lines: DataFrame, reuse=lambda df: df
) -> DataFrame:
    """Per medium: the share of orders lost without it, and the orders credited to it, which add up to all orders.

    Only the counted moves, at most one row per pair of media, meet in one task.
    """
    orders = reuse(web_orders(sessions, order_lines))
    effects = (
        journey_moves(sessions, session_sources, orders)
        .groupBy()
        .applyInPandas(removal_effects, "medium string, removal_effect double, share double")
    )
    return effects.where("removal_effect IS NOT NULL").select(
        "medium", "removal_effect", (F.col("share") * orders.agg(F.count(F.lit(1))).scalar()).alias("orders")
    )
