"""Streaming order-line versions into the current order lines and daily sales.

Order-line versions arrive as Parquet files in a landing folder. A Structured
Streaming file source picks up new files (its offsets live in the query's
checkpoint folder) and a `foreachBatch` sink appends each micro-batch to a log
of versions (see `sources.version_log`). The current lines are the latest
versions in the log, so late, stale and repeated versions need no care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resalytics.operators.orders import current_order_lines
from resalytics.plans.sales import daily_sales
from resalytics.sources.ingest import ORDER_COLUMNS, ORDER_KEY, ORDER_VERSION
from resalytics.sources.tables import schema_of
from resalytics.sources.version_log import append, read_log


def read_order_line_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order-line files of `source_dir` (names matching `file_glob`) as a stream, declared schema."""
    reader = spark.readStream.schema(schema_of("order_lines")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _has_key() -> Column:
    return F.col(ORDER_KEY).isNotNull() & F.col(ORDER_VERSION).isNotNull()


def order_lines_sink(log_path: str, quarantine_path: str):
    """`foreachBatch` function appending versions to the log, and rows without a key to the quarantine table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ORDER_COLUMNS)
        append(current_order_lines(rows.where(_has_key())), log_path)
        append(rows.where(~_has_key()), quarantine_path)

    return apply


def start_order_lines(
    stream: DataFrame, log_path: str, quarantine_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once every landed file is in the log."""
    writer = stream.writeStream.foreachBatch(order_lines_sink(log_path, quarantine_path)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_order_lines(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest version of every streamed line."""
    return current_order_lines(read_log(spark, log_path, schema_of("order_lines"))).select(*ORDER_COLUMNS)


def read_quarantined_order_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The distinct rows that arrived without a key or version time."""
    return read_log(spark, quarantine_path, schema_of("order_lines")).distinct()


def refresh_daily_gmv(spark: SparkSession, log_path: str, daily_path: str) -> DataFrame:
    """Write the daily post-cancel sales of the streamed lines to `daily_path` and return them as stored.

    Computed from the latest versions, so what a superseded version added to
    its day is gone without being subtracted.
    """
    daily = daily_sales(read_log(spark, log_path, schema_of("order_lines"))).select("created_at", "gmv", "orders")
    daily.write.mode("overwrite").parquet(daily_path)
    return spark.read.schema(daily.schema).parquet(daily_path)
