"""Keyed tables kept as logs: writers only append, readers keep what counts.

A batch appends its rows and touches nothing else, so its cost does not grow
with the table and a stop at any moment loses nothing. Every reader of a log
folds it with an operation for which order and repeats do not matter (latest
version, greatest value, distinct rows). A batch that is written twice, or
delivered again under a new stream checkpoint, therefore changes no result.

A log that has grown long is shortened by writing its folded rows to a new
folder and going on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from resalytics.sources.current_table import read_if_exists


def append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of the log, unfolded; none when nothing was written yet."""
    rows = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows
