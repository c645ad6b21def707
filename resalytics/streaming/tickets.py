"""Ticket effective dates kept current while the change log streams in.

A ticket's effective date depends only on its latest exact date and its latest
change of any kind. Each micro-batch appends both, per ticket it touches, to a
log (see `sources.version_log`); the latest over the whole log gives the
ticket's date. Rows may arrive in any order, however late, and any number of
times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resalytics.plans.shipping import EXACT_DATE, effective_date_from_summary, effective_value
from resalytics.sources.tables import schema_of
from resalytics.sources.version_log import append, read_log

LOG_SCHEMA = "issues_id string, exact struct<date: timestamp, value: string>, last_change_at timestamp"


def read_ticket_history_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema_of("ticket_history")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _latest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("issues_id").agg(
        F.max("exact").alias("exact"), F.max("last_change_at").alias("last_change_at")
    )


def ticket_changes_sink(log_path: str):
    """`foreachBatch` function appending the latest changes of each ticket in the batch."""

    def apply(history: DataFrame, batch_id: int) -> None:
        exact = F.when(
            F.col("updated_field") == EXACT_DATE, F.struct(F.col("date"), effective_value().alias("value"))
        )
        append(_latest(history.select("issues_id", exact.alias("exact"), F.col("date").alias("last_change_at"))), log_path)

    return apply


def start_ticket_changes(
    history_stream: DataFrame, log_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once every landed file is in the log."""
    writer = history_stream.writeStream.foreachBatch(ticket_changes_sink(log_path)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_ticket_effective_dates(
    spark: SparkSession, tickets: DataFrame, log_path: str, table_path: str
) -> DataFrame:
    """Write one row per ticket with its effective date (NULL without history) and return the table as stored."""
    changes = _latest(read_log(spark, log_path, LOG_SCHEMA)).withColumn("exact_value", F.col("exact.value"))
    date, source = effective_date_from_summary()
    dates = (
        tickets.select("issues_id")
        .join(changes, "issues_id", "left")
        .select("issues_id", date.alias("effective_date"), source.alias("source"))
    )
    dates.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(dates.schema).parquet(table_path)
