"""Loading raw feeds into clean tables: order lines and web-session shards.

Every loader reads with the declared schema, sets rows that fail a check
aside in a quarantine table instead of dropping them, and writes with
dynamic partition overwrite, so only the partitions a run touches are
replaced and a rerun on the same input leaves the same tables behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resalytics.functions.dates import MICROS_PER_HOUR, parse_yyyymmdd, utc_date
from resalytics.operators.orders import current_order_lines, latest_per_key
from resalytics.session import materialize
from resalytics.sources.current_table import (
    empty_partitions,
    merge_newest,
    read_if_exists,
    record_commit,
    replace_partitions,
    write_partitions,
)
from resalytics.sources.tables import column_names, read_table, schema_of
from resalytics.sources.version_log import append, read_log

ORDER_KEY = "order_product_id"
ORDER_VERSION = "updated_at"
ORDER_PARTITION = "order_date"
ORDER_COLUMNS = column_names("order_lines")
SESSION_KEY = ["fullVisitorId", "visitId", "table_suffix"]
# The same columns, shard first: rows laid out in this order are also laid out by shard.
SESSION_RANGE = ["table_suffix", "fullVisitorId", "visitId"]


def order_line_problem() -> Column:
    """Why a raw order line cannot be loaded (first reason that applies), or NULL."""
    return (
        F.when(F.col("order_product_id").isNull(), F.lit("missing order_product_id"))
        .when(F.col("order_id").isNull(), F.lit("missing order_id"))
        .when(F.col("created_at").isNull(), F.lit("missing created_at"))
        .when(F.col("updated_at").isNull(), F.lit("missing updated_at"))
        .when(F.col("gmv") < 0, F.lit("negative gmv"))
        .when(F.col("delivery_price") < 0, F.lit("negative delivery_price"))
    )


def current_table_schema():
    return schema_of("order_lines").add(ORDER_PARTITION, "date")


def read_current_order_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current order table: the thirteen order-line columns and `order_date`."""
    table = read_if_exists(spark, table_path, current_table_schema())
    if table is None:
        return spark.createDataFrame([], current_table_schema())
    return table.select(*ORDER_COLUMNS, ORDER_PARTITION)


def ingest_order_lines(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw order-line files into the current order table, partitioned by order date.

    Bad rows (missing key, order id or timestamps, negative money) go to
    `quarantine_path` with a `problem` column, partitioned by the raw file
    they came from, so reloading a file replaces its own quarantined rows.
    Good rows are merged by `order_product_id`, the greatest `updated_at`
    winning; only the order-date partitions that receive or lose a line are
    rewritten. Returns the current table.
    """
    raw = spark.read.schema(schema_of("order_lines")).parquet(source_path)
    checked = raw.select(*ORDER_COLUMNS, order_line_problem().alias("problem"), F.col("_metadata.file_name").alias("source_file"))
    files = [row[0] for row in checked.select("source_file").distinct().collect()]
    write_partitions(checked.where(F.col("problem").isNotNull()), quarantine_path, "source_file", files)
    good = checked.where(F.col("problem").isNull()).select(*ORDER_COLUMNS, utc_date("created_at").alias(ORDER_PARTITION))
    merge_newest(good, table_path, ORDER_KEY, ORDER_VERSION, ORDER_PARTITION)
    return read_current_order_table(spark, table_path)


def _hour_start(hour: int) -> Column:
    return F.timestamp_micros(F.lit(hour * MICROS_PER_HOUR))


def epoch_hour(ts: Column | str) -> Column:
    """UTC hours since the epoch of a timestamp: the batch number of an hourly feed."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def upsert_order_lines(
    order_lines: DataFrame,
    log_path: str,
    until_hour: int | None = None,
    hours_per_commit: int | None = None,
) -> DataFrame:
    """Merge hourly batches of order-line versions into the current order lines, kept as a log of versions.

    A batch is the set of versions whose `updated_at` falls in one UTC hour.
    What is new is told by the log, not by the clock: a version counts as
    pending while it is newer than the logged ones of its line, so versions
    that arrive after their hour was applied are not lost. Pending versions are
    appended in hour order, up to `until_hour` when given, `hours_per_commit`
    hours per commit (all of them in one commit by default; the latest version
    wins, so the grouping does not change the result). A job stopped at any
    point finds the rest still pending. Rows without a key or `updated_at` are
    skipped. Returns the current lines.
    """
    spark = order_lines.sparkSession
    keyed = order_lines.where(F.col(ORDER_KEY).isNotNull() & F.col(ORDER_VERSION).isNotNull())
    if until_hour is not None:
        keyed = keyed.where(F.col(ORDER_VERSION) < _hour_start(until_hour + 1))
    logged = (
        read_log(spark, log_path, schema_of("order_lines"))
        .groupBy(ORDER_KEY)
        .agg(F.max(ORDER_VERSION).alias("_logged"))
    )
    newer = F.col("_logged").isNull() | (F.col(ORDER_VERSION) > F.col("_logged"))
    # Written once: the commits below add to the log it was compared with.
    pending = materialize(keyed.join(logged, ORDER_KEY, "left").where(newer).select(*ORDER_COLUMNS))
    first, last = pending.agg(F.min(epoch_hour(ORDER_VERSION)), F.max(epoch_hour(ORDER_VERSION))).first()
    while first is not None and first <= last:
        end = last if hours_per_commit is None else min(last, first + hours_per_commit - 1)
        batch = pending.where(
            (F.col(ORDER_VERSION) >= _hour_start(first)) & (F.col(ORDER_VERSION) < _hour_start(end + 1))
        )
        append(current_order_lines(batch), log_path)
        record_commit(spark, log_path, end)
        first = pending.where(F.col(ORDER_VERSION) >= _hour_start(end + 1)).agg(F.min(epoch_hour(ORDER_VERSION))).first()[0]
    return current_order_lines(read_log(spark, log_path, schema_of("order_lines"))).select(*ORDER_COLUMNS)


HIT_COLUMNS = [
    "fullVisitorId",
    "visitId",
    "visitStartTime",
    "date",
    "table_suffix",
    "pageviews",
    "hitNumber",
    "type",
    "page_path",
    "content_group",
    "event_action",
    "transaction_id",
    "n_experiments",
]


def flatten_session_hits(sessions: DataFrame, suffix_prefix: str = "") -> DataFrame:
    """One row per distinct hit of the kept session shards.

    Only the hit fields used downstream are taken from the nested array
    (`arrays_zip` of single fields), so the scan prunes the rest of the hit
    struct. Sessions are moved before their hits become rows, into ranges of
    shard, visitor and visit. Copies of a session meet there and collapse; one
    sort, shard first, then drops equal hits that are left and suits a write
    by shard.
    """
    if suffix_prefix:
        sessions = sessions.where(F.col("table_suffix").startswith(suffix_prefix))
    zipped = F.arrays_zip(
        F.col("hits.hitNumber").alias("hitNumber"),
        F.col("hits.type").alias("type"),
        F.col("hits.page.pagePathLevel1").alias("page_path"),
        F.col("hits.contentGroup.contentGroup5").alias("content_group"),
        F.col("hits.eventInfo.eventAction").alias("event_action"),
        F.col("hits.transaction.transactionId").alias("transaction_id"),
        F.transform("hits", lambda h: F.coalesce(F.size(h["experiment"]), F.lit(-1))).alias("n_experiments"),
    )
    kept = sessions.select(
        "fullVisitorId",
        "visitId",
        "visitStartTime",
        "date",
        "table_suffix",
        F.col("totals.pageviews").alias("pageviews"),
        zipped.alias("hits"),
    ).repartitionByRange(*SESSION_RANGE).distinct()
    hits = kept.select(*HIT_COLUMNS[:6], F.explode("hits").alias("h")).select(
        *HIT_COLUMNS[:6],
        *(F.col(f"h.{c}").alias(c) for c in HIT_COLUMNS[6:12]),
        F.greatest(F.col("h.n_experiments"), F.lit(0)).cast("int").alias("n_experiments"),
    )
    whole_row = [*SESSION_RANGE, *(c for c in HIT_COLUMNS if c not in SESSION_RANGE)]
    return latest_per_key(hits, whole_row, [F.col("hitNumber")])


def ingest_session_shards(spark: SparkSession, data_dir: str, table_path: str, suffix_prefix: str = "") -> DataFrame:
    """Flatten the kept session shards into a hits table partitioned by `table_suffix`.

    Shards are read as one table; the prefix selects shards by name and is
    pushed to the scan. Rewriting a shard replaces only its own partition.
    Returns the hits of the kept shards as stored.
    """
    hits = flatten_session_hits(read_table(spark, data_dir, "sessions"), suffix_prefix)
    replace_partitions(hits, table_path, "table_suffix")
    # Declared, as shard names of digits alone would be read back as numbers.
    stored = spark.read.schema(hits.schema).parquet(table_path)
    if suffix_prefix:
        stored = stored.where(F.col("table_suffix").startswith(suffix_prefix))
    return stored.select(*HIT_COLUMNS)


QUARANTINE_COLUMNS = ["fullVisitorId", "visitId", "date", "table_suffix", "problem"]


def session_problem() -> Column:
    """Why a session row cannot be used (first reason that applies), or NULL.

    `bad_date` (not a valid yyyyMMdd), `misfiled` (date differs from the last
    eight characters of the shard name) or `no_hits` (NULL or empty hits,
    counted on one field so that a scan for the problem alone reads no other).
    """
    return (
        F.when(parse_yyyymmdd("date").isNull(), F.lit("bad_date"))
        .when(F.col("date") != F.substring(F.col("table_suffix"), -8, 8), F.lit("misfiled"))
        .when(F.coalesce(F.size("hits.hitNumber"), F.lit(0)) <= 0, F.lit("no_hits"))
    )


def session_problems(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split session rows into (failing rows with `problem`, clean rows, one copy each).

    Rows equal in visitor, visit and shard are copies. One of them is kept, a
    usable one if there is any, and every other is a `repeat`. Failing rows
    are found without moving any hits. Whole rows are moved once, into ranges
    of shard, visitor and visit: copies meet there, and a shard lies in few
    ranges, so the clean rows can be written by shard as they are.
    """
    counted = (
        sessions.select(*SESSION_KEY, F.struct(session_problem().alias("problem"), "date").alias("row"))
        .groupBy(*SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("kept"))
    )
    repeats = F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int"))
    problems = F.array_compact(F.concat(repeats, F.array("kept.problem")))
    failing = counted.select(
        "fullVisitorId", "visitId", "kept.date", "table_suffix", F.explode(problems).alias("problem")
    )
    clean = (
        sessions.where(session_problem().isNull())
        .repartitionByRange(*SESSION_RANGE)
        .dropDuplicates(SESSION_RANGE)
    )
    return failing, clean


def validate_sessions(spark: SparkSession, data_dir: str, quarantine_path: str, clean_path: str) -> DataFrame:
    """Check the session shards; write failing rows and clean rows, both partitioned by shard.

    Returns the quarantined rows as stored.
    """
    sessions = read_table(spark, data_dir, "sessions")
    rows = dict(sessions.groupBy("table_suffix").count().collect())
    failing, clean = session_problems(sessions)
    failing = materialize(failing)
    failed = dict(failing.groupBy("table_suffix").count().collect())
    write_partitions(failing, quarantine_path, "table_suffix", list(rows))
    replace_partitions(clean, clean_path, "table_suffix")
    # Every row is either failing or clean, so these shards have no clean rows.
    empty_partitions(clean, clean_path, "table_suffix", [shard for shard in rows if rows[shard] == failed.get(shard)])
    schema = StructType.fromDDL("fullVisitorId string, visitId bigint, date string, problem string, table_suffix string")
    stored = read_if_exists(spark, quarantine_path, schema)
    if stored is None:
        return spark.createDataFrame([], schema).select(*QUARANTINE_COLUMNS)
    return stored.select(*QUARANTINE_COLUMNS)
