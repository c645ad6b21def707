"""Figures over the last days, merged from one stored row per day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_days(
    daily: DataFrame, keys: list[str], days: int, figures: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Columns of `daily` merged over every run of `days` calendar days, each by its aggregate in `figures`.

    `daily` has a date column `day`. A run is named by its `last_day`, which
    goes from the first to the last day of the whole table, also over days
    without rows; a key has a row for each run that holds one of its days.

    The calendar is cut into blocks of `days` days, so a run is the beginning
    of one block and the end of the block before. Both grow by one day at a
    time, which makes a year's run no dearer than a week's.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    latest = daily.agg(F.max("day")).scalar()
    reach = F.least(F.date_add("day", days - 1), latest)
    ends = daily.select(*keys, F.explode(F.sequence("day", reach)).alias("last_day")).distinct()

    number = F.unix_date(F.coalesce("last_day", "day"))
    block = F.floor(number / F.lit(days))
    # A day's row belongs to its own block and, as part of the block before, to the next one.
    placed = (
        daily.unionByName(ends, allowMissingColumns=True)
        .withColumns({"block": block, "place": (number - block * days).cast("int")})
        .withColumn("later", F.explode(F.when(F.col("last_day").isNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
        .withColumn("block", F.col("block") + F.col("later"))
    )
    in_block = Window.partitionBy(*keys, "block")
    beginning = in_block.orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end_before = in_block.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)

    def part(later: int, span) -> Column:
        merged = [merge(F.when(F.col("later") == later, F.col(name))).over(span).alias(name) for name, merge in figures.items()]
        return F.struct(*merged)

    return (
        placed.select(*keys, "last_day", part(0, beginning).alias("now"), part(1, end_before).alias("before"))
        .where("last_day IS NOT NULL")
        .select(*keys, "last_day", F.inline(F.array("now", "before")))
        .groupBy(*keys, "last_day")
        .agg(*[merge(F.col(name)).alias(name) for name, merge in figures.items()])
    )
