"""Session settings the reports rely on.

On a cluster the session comes from the platform; `configure` only sets what
the reports need and leaves everything else (including the checkpoint folder)
to the cluster configuration. `local_session` is for running on one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REPORT_CONF = {
    # Dates and hours are reported in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesces small shuffle partitions, splits skewed
    # join partitions and switches joins to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in REPORT_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "resalytics", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session with the Spark UI off, sized for one machine; `conf` adds settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**REPORT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a folder; return it.

    The cluster's `spark.checkpoint.dir` is used when set. Only when neither it
    nor a context checkpoint folder exists is one created under the session's
    warehouse folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{table_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def table_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they maintain: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Stable folder for streaming-query checkpoints (offsets and state), so a restart resumes."""
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    return (configured or f"{table_root(spark)}/_checkpoints").rstrip("/") + "/streams"


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name under the checkpoint folder, deleted when the application ends."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder made by `scratch_folder` before the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` once as Parquet into the checkpoint folder and return it read back.

    For an intermediate that several branches of one report read: they then
    scan its columnar files, pruned to the columns each branch needs, instead
    of each recomputing it from the raw tables. The files sit in the
    cluster's shared checkpoint folder, so losing an executor loses nothing,
    and the plan read back starts from them. Each call writes a folder of
    its own, removed when the application ends; a caller that can tell
    earlier that it is no longer needed passes a `scratch_folder` and removes
    it with `remove_scratch`.
    """
    spark = df.sparkSession
    folder = f"{folder or scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
