"""Live per-day, per-variant experiment counts while intraday shards grow.

Each micro-batch of session rows appends three kinds of facts to logs (see
`sources.version_log`):

* exposed sessions, one row per (day, variant, session);
* carting sessions, one row per session with an add-to-cart hit;
* order credits, one row per order and reporting session.

The counts follow from the distinct facts and, per order, its earliest
session. A session row that arrives again, or an earlier session that arrives
later and takes an order's credit over, needs no correction of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resalytics.functions.dates import parse_yyyymmdd
from resalytics.plans.experiments import (
    DEFAULT_EXPERIMENT_ID,
    SESSION,
    cart_hits,
    exposed_hits,
    first_touch_from_exposures,
    intraday_hits,
)
from resalytics.sources.tables import schema_of
from resalytics.sources.version_log import append, read_log

EXPOSED_SCHEMA = "date date, user_type string, fullVisitorId string, visitId bigint"
CARTING_SCHEMA = "fullVisitorId string, visitId bigint"
CREDITS_SCHEMA = (
    "order_id string, visitStartTime bigint, fullVisitorId string, visitId bigint, hitNumber bigint, user_type string"
)
CREDIT_COLUMNS = ["order_id", "visitStartTime", *SESSION, "hitNumber", "user_type"]


class ExposureTables:
    """Paths of the tables the exposure stream maintains under one folder."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.exposed = f"{root}/exposed_sessions"
        self.carting = f"{root}/carting_sessions"
        self.credits = f"{root}/order_credits"
        self.counts = f"{root}/exposure_counts"


def read_session_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema_of("sessions")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def exposure_facts_sink(tables: ExposureTables, experiment_id: str = DEFAULT_EXPERIMENT_ID):
    """`foreachBatch` function appending the facts of a batch of session rows."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        hits = intraday_hits(batch)
        columns = ["date", *CREDIT_COLUMNS]
        exposures = exposed_hits(hits, experiment_id, columns).persist()
        exposed = exposures.where(F.col("user_type").isNotNull()).select(
            parse_yyyymmdd("date").alias("date"), "user_type", *SESSION
        )
        append(exposed.distinct(), tables.exposed)
        append(exposures.where(F.col("order_id").isNotNull()).select(*CREDIT_COLUMNS).distinct(), tables.credits)
        exposures.unpersist()
        append(cart_hits(batch).select(*SESSION).distinct(), tables.carting)

    return apply


def start_exposure_facts(
    session_stream: DataFrame,
    tables: ExposureTables,
    checkpoint_location: str,
    experiment_id: str = DEFAULT_EXPERIMENT_ID,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once every landed file is in the logs."""
    writer = session_stream.writeStream.foreachBatch(exposure_facts_sink(tables, experiment_id)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_exposure_counts(spark: SparkSession, tables: ExposureTables) -> DataFrame:
    """Write exposed, carting and ordering sessions per day and variant and return them as stored."""
    carting = read_log(spark, tables.carting, CARTING_SCHEMA).distinct().withColumn("cart", F.lit(1))
    ordering = (
        first_touch_from_exposures(read_log(spark, tables.credits, CREDITS_SCHEMA))
        .select(*SESSION, "user_type")
        .distinct()
        .withColumn("order", F.lit(1))
    )
    counts = (
        read_log(spark, tables.exposed, EXPOSED_SCHEMA)
        .distinct()
        .join(carting, SESSION, "left")
        .join(ordering, [*SESSION, "user_type"], "left")
        .groupBy("date", "user_type")
        .agg(
            F.count(F.lit(1)).alias("exposed"),
            F.count("cart").alias("carting"),
            F.count("order").alias("ordering"),
        )
    )
    counts.write.mode("overwrite").parquet(tables.counts)
    return spark.read.schema(counts.schema).parquet(tables.counts)
