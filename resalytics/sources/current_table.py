"""Partitioned Parquet tables kept current by key from a feed of row versions.

A version replaces the stored row of its key only when it is newer, so
batches may arrive out of order and merging a batch twice changes nothing.
Feeds of many small batches are better served by `sources.version_log`, whose
writers never rewrite a partition.

A merge rewrites only the partitions that hold a changed key:

1. the incoming rows are reduced to one per key;
2. they are joined on the key with the stored (key, version, partition)
   columns, which gives the winners and the partitions they leave or enter;
3. those partitions are read, stripped of the winners' old rows, joined with
   the winners, checkpointed to the cluster's checkpoint folder (so the write
   no longer reads the files it replaces) and written back with dynamic
   partition overwrite. Untouched partitions are never read in full.

Commits are recorded under `<table>/_commits`; Parquet readers skip folders
whose name starts with an underscore, so the log never shows up as data.
"""

from __future__ import annotations

import datetime as dt
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resalytics.operators.orders import latest_per_key

COMMITS = "_commits"
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at `path` read with `schema`, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df


def _partition_filter(column: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(column).isNull()
    return cond


def _partition_dir(path: str, column: str, value) -> str:
    text = HIVE_NULL if value is None else (value.isoformat() if isinstance(value, dt.date) else str(value))
    return f"{path.rstrip('/')}/{column}={text}"


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions of the table at `path` for which `df` has rows, written as `df` is laid out."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def empty_partitions(df: DataFrame, path: str, partition_by: str, values: list) -> None:
    """Replace the partitions `values` of the table at `path`, which has the columns of `df`, by empty ones."""
    data_schema = StructType([f for f in df.schema.fields if f.name != partition_by])
    for value in values:
        empty = df.sparkSession.createDataFrame([], data_schema)
        empty.write.mode("overwrite").parquet(_partition_dir(path, partition_by, value))


def write_partitions(df: DataFrame, path: str, partition_by: str, touched: list | None) -> None:
    """Replace exactly the `touched` partitions of the table at `path` with the rows of `df`.

    The `rebalance` hint shuffles rows by partition value, so each partition
    is written by few tasks into few files, while adaptive execution splits a
    partition value that holds a large share of the rows over several tasks.
    A touched partition for which `df` has no rows is replaced by an empty
    one; pass `touched=None` when every partition of `df` is new.
    """
    replace_partitions(df.hint("rebalance", partition_by), path, partition_by)
    if not touched:
        return
    written = {r[0] for r in df.select(partition_by).distinct().collect()}
    empty_partitions(df, path, partition_by, [value for value in touched if value not in written])


def merge_newest(updates: DataFrame, path: str, key: str, version: str, partition_by: str) -> list:
    """Merge row versions into the keyed table at `path`; return the partition values rewritten.

    Per key the greatest `version` wins. On a tie the stored row stays, so
    merging a batch again rewrites nothing.
    """
    spark = updates.sparkSession
    incoming = latest_per_key(updates.where(F.col(key).isNotNull()), [key], [F.col(version).desc()])
    schema = incoming.schema
    stored = read_if_exists(spark, path, schema)
    if stored is None:
        write_partitions(incoming, path, partition_by, None)
        return [r[0] for r in incoming.select(partition_by).distinct().collect()]
    winners = (
        incoming.join(
            stored.select(key, F.col(version).alias("_stored_version"), F.col(partition_by).alias("_stored_part")),
            key,
            "left",
        )
        .where(F.col("_stored_version").isNull() | (F.col(version) > F.col("_stored_version")))
        .checkpoint()
    )
    touched = [
        r[0]
        for r in winners.select(F.col(partition_by).alias("p"))
        .union(winners.where(F.col("_stored_version").isNotNull()).select(F.col("_stored_part").alias("p")))
        .distinct()
        .collect()
    ]
    if not touched:
        return []
    kept = stored.where(_partition_filter(partition_by, touched)).join(winners.select(key), key, "left_anti")
    rewritten = kept.unionByName(winners.select(*schema.names)).checkpoint()
    write_partitions(rewritten, path, partition_by, touched)
    return touched


def last_commit(spark: SparkSession, path: str) -> int | None:
    """Greatest batch id recorded in the table's commit log, or None."""
    log = read_if_exists(spark, f"{path.rstrip('/')}/{COMMITS}", "batch long")
    if log is None:
        return None
    return log.agg(F.max("batch")).first()[0]


def record_commit(spark: SparkSession, path: str, batch: int) -> None:
    """Append `batch` to the table's commit log."""
    row = [(int(batch), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    (
        spark.createDataFrame(row, "batch long, committed_at timestamp_ntz")
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{path.rstrip('/')}/{COMMITS}")
    )

