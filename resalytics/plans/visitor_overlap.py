"""Visitors that content groups share over any run of days, from one stored sketch per day and group.

A theta sketch keeps the visitors with the smallest hashes. Sketches of several
days merge into that of their union, and two groups' sketches intersect, so
neither question reads the sessions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.functions.dates import parse_yyyymmdd
from resalytics.operators.rolling import rolling_days

#: A sketch keeps up to 2**15 visitors, below which counts are exact. Beyond, a count strays by 0.55 % of the
#: visitors of both groups (one standard deviation); a full sketch takes 256 KB.
LOG_ENTRIES = 15


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """One row per day and content group with the sketch of its visitors.

    Hits without a group, and sessions without hits, make a row of group NULL,
    which tells that the day belongs to the period.
    """
    return (
        sessions.select(
            parse_yyyymmdd("date").alias("day"),
            F.when(F.col("fullVisitorId").isNotNull(), F.xxhash64("fullVisitorId")).alias("visitor"),
            F.explode_outer(F.array_distinct("hits.contentGroup.contentGroup5")).alias("content_group"),
        )
        .where("day IS NOT NULL")
        .groupBy("day", "content_group")
        .agg(F.theta_sketch_agg("visitor", LOG_ENTRIES).alias("visitors"))
    )


def visitor_overlap_approx(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per last day of a run of `days` days and pair of content groups seen in it: the visitors of both.

    `daily` comes from `daily_visitors`. A group paired with itself gives its own visitors.
    """
    runs = rolling_days(daily, ["content_group"], days, {"visitors": lambda v: F.theta_union_agg(v, LOG_ENTRIES)})
    runs = runs.where("content_group IS NOT NULL")
    a = runs.select("last_day", F.col("content_group").alias("group_a"), F.col("visitors").alias("of_a"))
    b = runs.select("last_day", F.col("content_group").alias("group_b"), F.col("visitors").alias("of_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b"))
    return (
        a.join(b, "last_day")
        .where("group_a <= group_b")
        .select("last_day", "group_a", "group_b", shared.cast("long").alias("visitors"))
    )
