"""Users whose trades tie them closely to confirmed off-platform sales.

A walk starts at a user with a confirmed case, follows trades at random and
returns to a confirmed case now and then. How often it meets a user is the
user's score (personalised PageRank on the graph of buyers and sellers).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.operators.orders import current_order_lines
from resalytics.session import materialize, remove_scratch, scratch_folder

OFF_PLATFORM = "off_platform"
#: Chance that the walk follows another trade instead of returning to a confirmed case.
FOLLOW = 0.85
#: Greatest relative error of a score.
TOLERANCE = 0.002
#: Steps between two looks at the error.
STEPS = 5


def trades_between(order_lines: DataFrame, refund_reviews: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trades and confirmed trades of each two users who traded, whoever bought: `one` comes before `other`.

    With `as_of`, only lines created and reviews closed before it count.
    """
    lines = current_order_lines(order_lines).where("customer_id != seller_id")
    reviews = refund_reviews.where(F.col("verdict") == OFF_PLATFORM)
    if as_of is not None:
        lines = lines.where(F.col("created_at") < F.lit(as_of))
        reviews = reviews.where(F.col("closed_at") < F.lit(as_of))
    cases = reviews.select("order_number", F.col("sku").alias("product_sku"), F.lit(1).alias("case")).distinct()
    return (
        lines.join(cases, ["order_number", "product_sku"], "left")
        .groupBy(F.least("customer_id", "seller_id").alias("one"), F.greatest("customer_id", "seller_id").alias("other"))
        .agg(F.count(F.lit(1)).alias("trades"), F.count("case").alias("confirmed"))
    )


def links_between(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """What each user's lift adds to another's in one step: `weight` times the lift of `giver` goes to `taker`.

    A user's link to itself holds its own part instead. The links are laid out
    by giver once and stay there, so that a step moves sums of lifts only.
    """
    spark = pairs.sparkSession
    known = lambda name, number, total: users.select(F.col("user_id").alias(name), F.col("id").alias(number), F.col("trades").alias(total))
    numbered = pairs.join(known("one", "a", "of_a"), "one").join(known("other", "b", "of_b"), "other")
    link = lambda giver, taker, total: F.struct(
        F.col(giver).alias("giver"), F.col(taker).alias("taker"), (FOLLOW * F.col("trades") / F.col(total)).alias("weight")
    )
    links = numbered.select(F.inline(F.array(link("a", "b", "of_b"), link("b", "a", "of_a"))))
    own = users.select(F.col("id").alias("giver"), F.col("id").alias("taker"), F.col("own").alias("weight"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return links.unionByName(own).repartition(parts, "giver").sortWithinPartitions("giver").persist(StorageLevel.DISK_ONLY)


def bypass_network_risk(order_lines: DataFrame, refund_reviews: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per user with a trade: confirmed trades, score, and `lift`, the score over the user's share of all trades.

    Lifts are solved for, since a trade passes them on evenly both ways: then
    the greatest change that one more step would make bounds the error of
    every user. Chebyshev's weights on the last two steps need about a third
    of the steps that plain repetition takes. No rows without confirmed trades.
    """
    spark = order_lines.sparkSession
    pairs = materialize(trades_between(order_lines, refund_reviews, as_of))
    users = (
        pairs.select(F.explode(F.array("one", "other")).alias("user_id"), "trades", "confirmed")
        .groupBy("user_id")
        .agg(F.sum("trades").alias("trades"), F.sum("confirmed").alias("confirmed"))
    )
    # Steps name users by number, which is shorter; written down, the numbers stay as they are.
    users = materialize(users.withColumn("id", F.monotonically_increasing_id()))
    trades, confirmed = users.agg(F.sum("trades"), F.sum("confirmed")).first()
    if not confirmed:
        return users.select("user_id", "confirmed", F.lit(0.0).alias("score"), F.lit(0.0).alias("lift")).where("false")

    # A user's lift is its own part plus the mean lift of its trades' partners.
    users = users.withColumn("own", (1 - FOLLOW) * F.col("confirmed") / confirmed * trades / F.col("trades"))
    links = links_between(pairs, users)
    itself = F.col("giver") == F.col("taker")
    state = users.select(F.col("id").alias("giver"), F.col("own").alias("lift"), F.lit(0.0).alias("before"))
    folder, weight, error = None, 2.0, float("inf")
    while True:
        for _ in range(STEPS):
            weight = 1 / (1 - FOLLOW**2 * weight / 4)
            state = (
                links.join(state, "giver")
                .groupBy("taker")
                .agg(
                    F.sum(F.when(itself, F.col("weight")).otherwise(F.col("weight") * F.col("lift"))).alias("target"),
                    F.max(F.when(itself, F.col("lift"))).alias("last"),
                    F.max(F.when(itself, F.col("before"))).alias("before"),
                )
                .select(
                    F.col("taker").alias("giver"),
                    (F.lit(weight) * (F.col("target") - F.col("before")) + F.col("before")).alias("lift"),
                    F.col("last").alias("before"),
                    (F.col("target") - F.col("last")).alias("change"),
                )
            )
        last_folder, folder = folder, scratch_folder(spark)
        state = materialize(state, folder)
        if last_folder:
            remove_scratch(spark, last_folder)
        last_error = error
        change, least, newly = state.agg(
            F.max(F.abs("change")),
            F.min(F.when(F.col("before") != 0, F.col("before"))),
            F.count_if((F.col("before") == 0) & (F.col("lift") != 0)),
        ).first()
        error = change / (1 - FOLLOW)
        if newly == 0 and (error <= TOLERANCE * least or error >= last_error):
            break
    links.unpersist()
    return users.join(state.select(F.col("giver").alias("id"), F.col("before").alias("lift")), "id").select(
        "user_id", "confirmed", (F.col("lift") * F.col("trades") / trades).alias("score"), "lift"
    )
