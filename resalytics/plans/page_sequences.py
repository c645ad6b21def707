"""Page sequences that often come before a purchase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.plans.experiments import PAGE, hit_fields
from resalytics.plans.web import SESSION_ROW


def visited_pages(sessions: DataFrame) -> DataFrame:
    """Per session: whether it bought (0 or 1) and its pages in order, in a buying session only those before the order."""
    hits = hit_fields(n="hitNumber", type="type", path="page.pagePathLevel1", order_id="transaction.transactionId")
    order_hits = F.transform(F.filter("hit", lambda h: h["order_id"].isNotNull()), lambda h: h["n"])
    pages = F.filter(
        "hit",
        lambda h: (h["type"] == PAGE) & h["path"].isNotNull() & (F.col("ordered_at").isNull() | (h["n"] < F.col("ordered_at"))),
    )
    in_order = F.array_sort(F.transform(pages, lambda h: F.struct(h["n"].alias("n"), h["path"].alias("path"))))
    return (
        sessions.select(*SESSION_ROW, hits.alias("hit"))
        .withColumn("ordered_at", F.array_min(order_hits))
        .select(*SESSION_ROW, F.col("ordered_at").isNotNull().cast("int").alias("bought"), in_order["path"].alias("pages"))
        .dropDuplicates(SESSION_ROW)
        .select("bought", "pages")
    )


def extended(found: DataFrame) -> DataFrame:
    """Each sequence of `found` followed by each page that comes later in its session.

    `later` holds the pages after the earliest place where a session has
    completed the sequence, so a session has every sequence once.
    """
    following = found.select("*", F.explode(F.array_distinct("later")).alias("page"))
    place = F.array_position("later", F.col("page")).cast("int")
    return following.select(
        "bought",
        F.concat("sequence", F.array("page")).alias("sequence"),
        F.slice("later", place + 1, F.size("later")).alias("later"),
    )


def purchase_page_sequences(
    sessions: DataFrame, max_length: int = 3, min_share: float = 0.01, reuse=lambda df: df
) -> DataFrame:
    """Sequences of 2 to `max_length` pages that at least `min_share` of the buying sessions contain, in order but with gaps.

    `lift` compares their share of buying sessions with that of all sessions.
    Sequences grow by one page at a time, and only those that are frequent
    themselves: a longer one can't be more frequent than its beginning.
    """
    if max_length < 2:
        raise ValueError(f"max_length must be at least 2, not {max_length}")
    visits = reuse(visited_pages(sessions))
    total, buying = visits.agg(F.count(F.lit(1)), F.coalesce(F.sum("bought"), F.lit(0))).first()
    found = visits.select("bought", F.array().cast("array<string>").alias("sequence"), F.col("pages").alias("later"))
    frequent = []
    for _ in range(max_length):
        found = extended(found)
        counts = found.groupBy("sequence").agg(
            F.sum("bought").alias("buying_sessions"), F.sum(1 - F.col("bought")).alias("other_sessions")
        )
        often = (F.col("buying_sessions") > 0) & (F.col("buying_sessions") / F.lit(max(buying, 1)) >= min_share)
        frequent.append(reuse(counts.where(often)))
        found = found.join(frequent[-1].select("sequence"), "sequence", "left_semi")
    of_all = (F.col("buying_sessions") + F.col("other_sessions")) / F.lit(max(total, 1))
    return reduce(DataFrame.unionByName, frequent[1:]).withColumn(
        "lift", F.col("buying_sessions") / F.lit(max(buying, 1)) / of_all
    )
