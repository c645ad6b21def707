"""Deciles of the delivery price over the last weeks, from one stored sketch per day and carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.functions.dates import utc_date
from resalytics.operators.orders import current_order_lines
from resalytics.operators.rolling import rolling_days

#: Size of the quantile sketches: ranks stray by less than 0.5 % of the lines in 99 of 100 cases, at some 10 KB each.
SKETCH_SIZE = 1024
DECILES = [i / 10 for i in range(1, 10)]


def daily_delivery_prices(order_lines: DataFrame) -> DataFrame:
    """Per order day and carrier: number of current lines, least and greatest delivery price, and a sketch of all prices in cents."""
    cents = (F.col("delivery_price") * 100).cast("long")
    return (
        current_order_lines(order_lines)
        .groupBy(utc_date("created_at").alias("day"), "delivery_provider")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("delivery_price").alias("low"),
            F.max("delivery_price").alias("high"),
            F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("prices"),
        )
    )


#: How the figures of several days or carriers become one.
MERGE = {"n": F.sum, "low": F.min, "high": F.max, "prices": lambda prices: F.kll_merge_agg_bigint(prices, SKETCH_SIZE)}


def delivery_price_trend_approx(daily: DataFrame, days: int = 28) -> DataFrame:
    """Minimum, deciles and maximum of the delivery price over every run of `days` days, per carrier and over all of them.

    `daily` comes from `daily_delivery_prices`. Lines without a carrier form a
    carrier of their own; rows over all carriers are marked `all_carriers`.
    """
    per_carrier = daily.withColumn("all_carriers", F.lit(False))
    overall = daily.groupBy("day").agg(*[merge(F.col(name)).alias(name) for name, merge in MERGE.items()])
    both = per_carrier.unionByName(overall.withColumn("all_carriers", F.lit(True)), allowMissingColumns=True)
    runs = rolling_days(both, ["all_carriers", "delivery_provider"], days, MERGE)
    cents = F.kll_sketch_get_quantile_bigint("prices", F.array(*[F.lit(rank) for rank in DECILES]))
    deciles = F.transform(cents, lambda c: (c.cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
    return runs.select(
        "last_day",
        "all_carriers",
        "delivery_provider",
        "n",
        F.concat(F.array("low"), deciles, F.array("high")).alias("quantiles"),
    )
