"""Loaders and streams over small hand-built feeds: restarts, replays and late rows.

Every feed is split into files that land one after another. A stream is run
over the first files, stopped, and resumed from its checkpoint once the rest
have landed; the tables it maintains must then equal the batch reports over
the whole feed.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from resalytics import jobs
from resalytics.operators.orders import current_order_lines
from resalytics.plans import sales
from resalytics.sources import ingest
from resalytics.sources.current_table import last_commit
from resalytics.sources.tables import read_table, schema_of
from resalytics.streaming import exposure as exposure_stream
from resalytics.streaming import order_lines as order_line_stream
from tests.oracle import as_bag


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 2, day, hour, minute)


def line(order, product, created, updated, gmv, status="paid", line_status="AVAILABLE", customer="c1"):
    return (order, f"N-{order}", product, f"sku-{product}", customer, "s1", created, updated,
            Decimal(gmv), Decimal("5.00"), "IN_HOUSE", status, line_status)


# Order-line versions in the order they land, three files. Made up for the test.
FIRST = [
    line("o1", "p1", ts(28, 10), ts(28, 10, 5), "100.00"),
    line("o1", "p2", ts(28, 11), ts(28, 11, 5), "50.00", status="pending"),
]
SECOND = [
    line("o1", "p2", ts(28, 11), ts(28, 12, 30), "50.00"),                      # joins the post-cancel set
    line("o2", "p3", ts(29, 8), ts(29, 8, 10), "30.00", customer="c2"),         # leap day
    line("o2", "p4", ts(29, 9), ts(29, 9, 5), "20.00", customer="c2"),
    line("o9", None, ts(29, 9), ts(29, 9, 30), "1.00"),                         # no key
]
THIRD = [
    line("o1", "p1", ts(28, 10), ts(29, 9), "100.00", status="canceled"),       # leaves the set, moves GMV out of the 28th
    line("o2", "p3", ts(29, 8), ts(29, 8, 10), "30.00", customer="c2"),         # exact repeat
    line("o2", "p4", ts(29, 9), ts(29, 7), "999.00", customer="c2"),            # stale version arriving late
    line("o2", "p4", ts(29, 9), ts(29, 10), "20.00", customer="c2", line_status="UNAVAILABLE"),
    line("o3", "p5", ts(26, 23, 59), ts(27, 0, 1), "12.34", customer="c3"),     # an older day, arriving last
]
FEED = FIRST + SECOND + THIRD


def land(spark, rows, schema, landing: Path, name: str, scratch: Path) -> None:
    """Write `rows` as one Parquet file `name` into `landing`, appearing at once."""
    staging = scratch / f"staging-{name}"
    scratch.mkdir(exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(staging))
    part = next(p for p in staging.iterdir() if p.name.endswith(".parquet"))
    landing.mkdir(parents=True, exist_ok=True)
    os.replace(part, landing / name)


@pytest.fixture
def feed_dir(tmp_path):
    return tmp_path


def order_schema():
    return schema_of("order_lines")


def expected_current(spark):
    """The latest version of every line that has a key."""
    feed = spark.createDataFrame(FEED, order_schema())
    return current_order_lines(feed.where(F.col("order_product_id").isNotNull())).select(*ingest.ORDER_COLUMNS)


def test_stream_current_order_lines_resumes_after_stop(spark, feed_dir):
    landing, log, quarantine, checkpoint = (str(feed_dir / n) for n in ("landing", "log", "quarantine", "checkpoint"))
    landing = Path(landing)
    land(spark, FIRST, order_schema(), landing, "a.parquet", feed_dir)
    land(spark, SECOND, order_schema(), landing, "b.parquet", feed_dir)

    def run():
        stream = order_line_stream.read_order_line_stream(spark, str(landing), max_files_per_trigger=1)
        order_line_stream.start_order_lines(stream, log, quarantine, checkpoint).awaitTermination()

    def current():
        return as_bag(order_line_stream.read_streamed_order_lines(spark, log).collect())

    run()
    logged = spark.read.parquet(log).count()
    land(spark, THIRD, order_schema(), landing, "c.parquet", feed_dir)
    run()
    # The resumed run read the third file only: the latest version of each of its four lines.
    assert spark.read.parquet(log).count() == logged + 4
    assert current() == as_bag(expected_current(spark).collect())
    assert order_line_stream.read_quarantined_order_lines(spark, quarantine).count() == 1

    # A replayed micro-batch and rows already applied change nothing.
    sink = order_line_stream.order_lines_sink(log, quarantine)
    sink(spark.createDataFrame(THIRD, order_schema()), 0)
    sink(spark.createDataFrame(FEED, order_schema()), 99)
    assert current() == as_bag(expected_current(spark).collect())
    assert order_line_stream.read_quarantined_order_lines(spark, quarantine).count() == 1


def test_stream_daily_gmv_equals_daily_sales_after_restart(spark, feed_dir):
    landing = feed_dir / "landing"
    log, quarantine, daily, checkpoint = (str(feed_dir / n) for n in ("log", "quarantine", "daily", "checkpoint"))

    def run():
        stream = order_line_stream.read_order_line_stream(spark, str(landing), max_files_per_trigger=1)
        order_line_stream.start_order_lines(stream, log, quarantine, checkpoint).awaitTermination()
        return order_line_stream.refresh_daily_gmv(spark, log, daily)

    land(spark, FIRST + SECOND, order_schema(), landing, "a.parquet", feed_dir)
    partial = run()
    assert {r.created_at: r.gmv for r in partial.collect()} == {
        dt.date(2024, 2, 28): Decimal("150.00"),
        dt.date(2024, 2, 29): Decimal("50.00"),
    }
    land(spark, THIRD, order_schema(), landing, "b.parquet", feed_dir)
    result = run()
    keyed = spark.createDataFrame(FEED, order_schema()).where(F.col("order_product_id").isNotNull())
    expected = sales.daily_sales(keyed).select("created_at", "gmv", "orders")
    assert as_bag(result.collect()) == as_bag(expected.collect())
    # The 28th keeps only the line that joined later; the 29th lost its unavailable line.
    assert {r.created_at: r.gmv for r in result.collect()} == {
        dt.date(2024, 2, 28): Decimal("50.00"),
        dt.date(2024, 2, 29): Decimal("30.00"),
        dt.date(2024, 2, 26): Decimal("12.34"),
    }


def test_upsert_order_lines_resumes_by_hour(spark, feed_dir):
    table = str(feed_dir / "current")
    feed = spark.createDataFrame(FEED, order_schema())
    stop_hour = int(dt.datetime(2024, 2, 28, 12, tzinfo=dt.timezone.utc).timestamp() // 3600)
    ingest.upsert_order_lines(feed, table, until_hour=stop_hour)
    assert last_commit(spark, table) == stop_hour
    ingest.upsert_order_lines(feed, table, hours_per_commit=1)
    result = ingest.upsert_order_lines(feed, table)
    assert as_bag(result.collect()) == as_bag(expected_current(spark).collect())


def test_ingest_order_lines_quarantines_and_reruns(spark, feed_dir):
    source = feed_dir / "raw"
    bad = [line("o7", "p7", ts(28, 1), ts(28, 2), "-1.00")]
    land(spark, FEED + bad, order_schema(), source, "raw.parquet", feed_dir)
    table, quarantine = str(feed_dir / "table"), str(feed_dir / "quarantine")
    first = ingest.ingest_order_lines(spark, str(source), table, quarantine).collect()
    second = ingest.ingest_order_lines(spark, str(source), table, quarantine).collect()
    assert as_bag(first) == as_bag(second)
    problems = sorted(r.problem for r in spark.read.parquet(quarantine).collect())
    assert problems == ["missing order_product_id", "negative gmv"]
    assert {r.order_product_id for r in first} == {"p1", "p2", "p3", "p4", "p5"}


# Ticket change log landing out of date order, with a repeated row. Made up for the test.
TICKETS = [("t1", "N-1", "sku-1", "delivery", "done", "d1"), ("t2", "N-2", "sku-2", "pickup", "done", "d1"),
           ("t3", "N-3", "sku-3", "delivery", "open", None)]
HISTORY_LATE_FIRST = [
    ("t1", dt.datetime(2024, 3, 10, 9), "Exact date", "", "2024-03-12"),
    ("t2", dt.datetime(2024, 3, 20, 9), "Status", "open", "done"),
]
HISTORY_EARLY_LATER = [
    ("t1", dt.datetime(2024, 2, 10, 9), "Exact date", "", "2024-02-11"),       # thirty days older, arrives later
    ("t2", dt.datetime(2024, 3, 25, 9), "Status", "done", "closed"),
    ("t2", dt.datetime(2024, 3, 20, 9), "Status", "open", "done"),             # repeat
]


def test_stream_exposure_counts_resume_over_split_shards(spark, odd, tmp_path):
    """The odd-rows sessions (repeated rows included) land as three files; copies may fall in different files."""
    sessions = read_table(spark, odd, "sessions").coalesce(1).withColumn(
        "_file", F.pmod(F.monotonically_increasing_id(), F.lit(3))
    )
    landing = tmp_path / "landing"

    def land_part(i: int) -> None:
        staging = tmp_path / f"staging-{i}"
        sessions.where(F.col("_file") == i).drop("_file").coalesce(1).write.parquet(str(staging))
        part = next(p for p in staging.iterdir() if p.name.endswith(".parquet"))
        landing.mkdir(exist_ok=True)
        os.replace(part, landing / f"shard-{i}.parquet")

    tables = exposure_stream.ExposureTables(str(tmp_path / "counts"))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = exposure_stream.read_session_stream(spark, str(landing), max_files_per_trigger=1)
        exposure_stream.start_exposure_facts(stream, tables, checkpoint).awaitTermination()

    land_part(0)
    land_part(1)
    run()
    land_part(2)
    run()
    result = exposure_stream.refresh_exposure_counts(spark, tables)
    at_once = jobs.stream_intraday_exposure_counts(spark, odd)
    assert as_bag(result.collect()) == as_bag(at_once.collect())
    assert result.count() > 0


def test_late_version_of_an_applied_hour_is_merged(spark, feed_dir):
    table = str(feed_dir / "current")
    early = [line("o1", "p1", ts(28, 10), ts(28, 10, 5), "100.00")]
    late = [line("o1", "p1", ts(28, 10), ts(28, 10, 50), "90.00"), line("o0", "p0", ts(27, 1), ts(27, 1, 1), "5.00")]
    ingest.upsert_order_lines(spark.createDataFrame(early, order_schema()), table)
    result = ingest.upsert_order_lines(spark.createDataFrame(early + late, order_schema()), table)
    assert {r.order_product_id: r.gmv for r in result.collect()} == {"p1": Decimal("90.00"), "p0": Decimal("5.00")}


def test_reloaded_file_without_bad_rows_clears_its_quarantine(spark, feed_dir):
    source, table, quarantine = feed_dir / "raw", str(feed_dir / "table"), str(feed_dir / "quarantine")
    bad = [line("o7", "p7", ts(28, 1), ts(28, 2), "-1.00")]
    land(spark, FIRST + bad, order_schema(), source, "raw.parquet", feed_dir / "with")
    ingest.ingest_order_lines(spark, str(source), table, quarantine)
    assert spark.read.parquet(quarantine).count() == 1
    land(spark, FIRST, order_schema(), source, "raw.parquet", feed_dir / "without")
    spark.catalog.refreshByPath(str(source))
    ingest.ingest_order_lines(spark, str(source), table, quarantine)
    assert spark.read.schema("problem string").parquet(quarantine).count() == 0


def test_stream_jobs_read_folders_and_keep_rows_under_a_new_checkpoint(spark, tmp_path):
    """Tables stored as folders of parts, run through the jobs; then more rows and a fresh checkpoint folder."""
    data = tmp_path / "data"
    parts = data / "order_lines.parquet"
    land(spark, FIRST + SECOND, order_schema(), parts, "part-0.parquet", tmp_path / "a")
    assert jobs.stream_current_order_lines(spark, str(data)).count() == 4
    assert jobs.stream_daily_gmv(spark, str(data)).count() == 2
    land(spark, THIRD, order_schema(), parts, "part-1.parquet", tmp_path / "b")
    before = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    spark.conf.set("spark.sql.streaming.checkpointLocation", str(tmp_path / "new-checkpoints"))
    try:
        lines = jobs.stream_current_order_lines(spark, str(data))
        daily = jobs.stream_daily_gmv(spark, str(data))
    finally:
        if before is None:
            spark.conf.unset("spark.sql.streaming.checkpointLocation")
        else:
            spark.conf.set("spark.sql.streaming.checkpointLocation", before)
    assert as_bag(lines.collect()) == as_bag(expected_current(spark).collect())
    assert {r.created_at: r.gmv for r in daily.collect()} == {
        dt.date(2024, 2, 28): Decimal("50.00"),
        dt.date(2024, 2, 29): Decimal("30.00"),
        dt.date(2024, 2, 26): Decimal("12.34"),
    }
