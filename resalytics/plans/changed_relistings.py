"""Listings of the same object put up again with another title, price or colour.

Record linkage with learned weights: how often two random listings of one
seller agree in an attribute is counted, and how often two listings of one
object do is learned from the pairs themselves.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Attributes compared, each as one value; two missing values tell nothing.
ATTRIBUTES = ["title", "price", "colour", "size"]
#: A listing is compared with the latest earlier one of its seller that agrees in one of these pairs.
MEETING = [("title", "size"), ("title", "price"), ("title", "colour"), ("size", "price"), ("size", "colour")]
#: Share of relistings expected to differ in an attribute, and how many relistings that expectation weighs as much as.
EXPECTED_CHANGES, EXPECTATION_WEIGHT = 0.05, 100
ROUNDS = 50


def compared(products: DataFrame) -> DataFrame:
    """Pairs of a listing and a later one that may show the same object.

    Each attribute is 1 where the two agree, 0 where they differ, -1 where one
    lacks it. A listing meets one earlier listing per way of meeting at most,
    so the pairs grow with the listings however many a seller has.
    """
    listings = products.where("seller_id IS NOT NULL AND created_at IS NOT NULL").select(
        "seller_id", "sku", "created_at", *attribute_values()
    )

    def pairs(meeting: tuple[str, str]) -> DataFrame:
        alike = Window.partitionBy("seller_id", *meeting).orderBy("created_at", "sku")
        earlier = F.lag(F.struct("sku", "created_at", *ATTRIBUTES)).over(alike)
        agreement = [
            F.coalesce((F.col(name) == F.col(f"earlier.{name}")).cast("int"), F.lit(-1)).alias(name) for name in ATTRIBUTES
        ]
        return (
            listings.where(" AND ".join(f"{name} IS NOT NULL" for name in meeting))
            .withColumn("earlier", earlier)
            .where("earlier.created_at < created_at")
            .select(F.col("earlier.sku").alias("sku"), F.col("sku").alias("sku_reposted"), *agreement)
        )

    return reduce(DataFrame.union, [pairs(meeting) for meeting in MEETING]).distinct()


def attribute_values() -> list:
    size = F.when(
        F.col("product_height").isNotNull() & F.col("product_width").isNotNull(), F.struct("product_height", "product_width")
    )
    return [
        F.col("slug_fr").alias("title"), F.col("price_value_eur").alias("price"), F.col("color_id").alias("colour"), size.alias("size")
    ]


def chance_agreement(products: DataFrame) -> tuple[float, dict[str, float]]:
    """Number of pairs of listings of one seller, and the share of them that agree in each attribute."""
    listings = products.where("seller_id IS NOT NULL").select("seller_id", *attribute_values())

    def pairs(*key: str) -> float:
        n = F.count(F.lit(1)).cast("double")
        groups = listings.where(F.col(key[-1]).isNotNull()).groupBy(*key).agg((n * (n - 1) / 2).alias("pairs"))
        return groups.agg(F.sum("pairs")).first()[0] or 0.0

    all_pairs = max(pairs("seller_id"), 1.0)
    # Half a pair more, so that an attribute nobody shares keeps a finite weight.
    return all_pairs, {name: min((pairs("seller_id", name) + 0.5) / all_pairs, 0.99) for name in ATTRIBUTES}


def match_chances(patterns: np.ndarray, counts: np.ndarray, all_pairs: float, by_chance: np.ndarray) -> np.ndarray:
    """Chance that a pair shows one object, for each pattern of agreement, by expectation-maximisation."""
    same, known = patterns == 1, patterns >= 0
    other = np.where(known, np.where(same, by_chance, 1 - by_chance), 1).prod(axis=1)
    agree, share = np.full(len(by_chance), 1 - EXPECTED_CHANGES), counts.sum() / all_pairs / 2
    for _ in range(ROUNDS):
        one = np.where(known, np.where(same, agree, 1 - agree), 1).prod(axis=1)
        chance = share * one / (share * one + (1 - share) * other)
        weight = (counts * chance)[:, None]
        agree = ((weight * same).sum(axis=0) + EXPECTATION_WEIGHT * (1 - EXPECTED_CHANGES)) / (
            (weight * known).sum(axis=0) + EXPECTATION_WEIGHT
        )
        share = min(weight.sum() / all_pairs, 0.5)
    return chance


def changed_relistings(products: DataFrame, least_chance: float = 0.9, reuse=lambda df: df) -> DataFrame:
    """Pairs of a listing and a later one of the same object that differ in title, price, colour or size.

    `chance` is the estimated chance that both show one object. An object
    listed several times gives a chain of pairs. Pairs that agree in everything
    are left to `relisted_products`. An object without a size whose title
    changed can't be found.
    """
    pairs = reuse(compared(products))
    # One row per pattern of agreement: 81 at most.
    patterns = pairs.groupBy(*ATTRIBUTES).count().collect()
    schema = f"{', '.join(f'{name} int' for name in ATTRIBUTES)}, chance double"
    chances = []
    if patterns:
        all_pairs, by_chance = chance_agreement(products)
        table = np.array([tuple(row) for row in patterns])
        found = match_chances(table[:, :-1], table[:, -1], all_pairs, np.array([by_chance[name] for name in ATTRIBUTES]))
        chances = [(*map(int, row[:-1]), float(chance)) for row, chance in zip(table, found)]
    changed = [F.coalesce(F.col(name) == 0, F.lit(False)).alias(f"{name}_changed") for name in ATTRIBUTES]
    return (
        pairs.join(products.sparkSession.createDataFrame(chances, schema), ATTRIBUTES)
        .where(F.col("chance") >= least_chance)
        .select("sku", "sku_reposted", *changed, "chance")
        .where(" OR ".join(f"{name}_changed" for name in ATTRIBUTES))
    )
