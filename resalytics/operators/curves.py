"""Threshold curves: how many entities are reached within each threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def threshold_curve(
    df: DataFrame,
    entity: str,
    diff: str,
    thresholds: Sequence[int] = tuple(range(1, 61)),
    days_col: str = "days",
    count_col: str = "n_entities",
) -> DataFrame:
    """Distinct entities having a row with `diff <= t`, for each integer threshold `t`.

    NULL diffs count nowhere and negative ones everywhere; a threshold nobody
    reaches gives 0. When `df` is empty the result is empty.

    Rather than copying every row once per threshold, the entities are first
    reduced to their smallest diff and then to a histogram over the threshold
    range, whose size is bounded by the thresholds, not by the data.
    """
    ts = sorted({int(t) for t in thresholds})
    if not ts:
        raise ValueError("thresholds must not be empty")
    lo, hi = ts[0], ts[-1]
    per_entity = (
        df.where(F.col(entity).isNotNull() & F.col(diff).isNotNull())
        .groupBy(entity)
        .agg(F.min(diff).alias("_m"))
        .select(F.greatest(F.ceil("_m"), F.lit(lo)).cast("long").alias("_b"))
        .where(F.col("_b") <= hi)
    )
    histogram = per_entity.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    reached = (
        histogram.select(
            F.explode(F.filter(F.array(*[F.lit(t) for t in ts]), lambda t: t >= F.col("_b"))).alias(days_col),
            "_n",
        )
        .groupBy(days_col)
        .agg(F.sum("_n").alias("_reached"))
    )
    spark = df.sparkSession
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(t) for t in ts])).alias(days_col))
        .where(df.exists())
    )
    return (
        grid.join(reached, days_col, "left")
        .select(
            F.col(days_col).cast("int").alias(days_col),
            F.coalesce(F.col("_reached"), F.lit(0)).cast("long").alias(count_col),
        )
        .orderBy(days_col)
    )
