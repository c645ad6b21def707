"""Declared schemas of the marketplace tables and their readers.

Tables are read with their declared schema rather than an inferred one, so a
file that drifts fails at the scan instead of producing silently different
types downstream. Each table lives at `<data_dir>/<name>.parquet` (a file or a
folder of part files); column pruning and filter pushdown reach the Parquet
scan because readers return plain lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ORDER_LINES_DDL = (
    "order_id string, order_number string, order_product_id string, product_sku string, "
    "customer_id string, seller_id string, created_at timestamp, updated_at timestamp, "
    "gmv decimal(18,2), delivery_price decimal(18,2), delivery_provider string, "
    "order_status string, order_product_status string"
)

PRODUCTS_DDL = (
    "product_id string, sku string, seller_id string, status string, is_retail boolean, "
    "created_at timestamp, slug_fr string, color_id string, price_value_eur decimal(18,2), "
    "product_height double, product_width double"
)

PRODUCT_HISTORY_DDL = "product_id string, date string, status string"

REFUNDS_DDL = (
    "order_number string, sku string, type string, respo string, date string, "
    "amount decimal(18,2)"
)

TICKETS_DDL = (
    "issues_id string, ordernumber string, sku string, shipping_type string, "
    "shipping_status string, shipper_login string"
)

TICKET_HISTORY_DDL = (
    "issues_id string, date timestamp, updated_field string, old_value string, "
    "new_value string"
)

HIT_DDL = (
    "struct<hitNumber: bigint, type: string, page: struct<pagePathLevel1: string>, "
    "contentGroup: struct<contentGroup5: string>, eventInfo: struct<eventAction: string>, "
    "transaction: struct<transactionId: string>, "
    "experiment: array<struct<experimentId: string, experimentVariant: string>>>"
)

SESSIONS_DDL = (
    "fullVisitorId string, visitId bigint, visitStartTime bigint, date string, "
    f"totals struct<pageviews: bigint>, hits array<{HIT_DDL}>, table_suffix string"
)

SESSION_SOURCES_DDL = "fullVisitorId string, visitId bigint, medium string, campaign string, device string"

REFUND_REVIEWS_DDL = (
    "review_id string, order_number string, sku string, opened_at timestamp, closed_at timestamp, verdict string"
)

SCHEMAS: dict[str, str] = {
    "order_lines": ORDER_LINES_DDL,
    "products": PRODUCTS_DDL,
    "product_history": PRODUCT_HISTORY_DDL,
    "refunds": REFUNDS_DDL,
    "tickets": TICKETS_DDL,
    "ticket_history": TICKET_HISTORY_DDL,
    "sessions": SESSIONS_DDL,
    "session_sources": SESSION_SOURCES_DDL,
    "refund_reviews": REFUND_REVIEWS_DDL,
}


def schema_of(name: str) -> StructType:
    """Declared schema of a marketplace table as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def column_names(name: str) -> list[str]:
    """Top-level column names of a flat marketplace table, without needing a session."""
    names, depth, start = [], 0, 0
    ddl = SCHEMAS[name] + ","
    for i, ch in enumerate(ddl):
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a stream finds a table, be it one file or a folder of parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), "*.parquet"
    return data_dir, f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str, suffix_prefix: str = "") -> DataFrame:
    """Read every session shard as one table, keeping shards whose name starts with a prefix.

    The prefix test is a `startsWith` predicate on `table_suffix`, which Spark
    pushes to the scan and, when the data is partitioned by shard, turns into
    partition pruning.
    """
    sessions = read_table(spark, data_dir, "sessions")
    if suffix_prefix:
        sessions = sessions.where(F.col("table_suffix").startswith(suffix_prefix))
    return sessions


class Tables:
    """Lazy accessors for the marketplace tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def product_history(self) -> DataFrame:
        return self.read("product_history")

    @property
    def refunds(self) -> DataFrame:
        return self.read("refunds")

    @property
    def tickets(self) -> DataFrame:
        return self.read("tickets")

    @property
    def ticket_history(self) -> DataFrame:
        return self.read("ticket_history")

    @property
    def session_sources(self) -> DataFrame:
        return self.read("session_sources")

    @property
    def refund_reviews(self) -> DataFrame:
        return self.read("refund_reviews")

    def sessions(self, suffix_prefix: str = "") -> DataFrame:
        return read_sessions(self.spark, self.data_dir, suffix_prefix)
