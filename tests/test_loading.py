"""Session loaders: shard selection and the clean table beside the quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from resalytics.sources import ingest
from resalytics.sources.tables import read_table, schema_of
from tests.plans import exchanges
from tests.rows import table


def session(visit: int, day: str = "20210701", shard: str | None = None, hits: int | None = 1, **columns) -> dict:
    """Visit number `visit` of visitor `v1`, with so many page views."""
    views = None if hits is None else [(n, "PAGE", ("/",), None, None, None, []) for n in range(1, hits + 1)]
    return {
        "fullVisitorId": "v1", "visitId": visit, "visitStartTime": visit, "date": day, "totals": (hits,), "hits": views,
        "table_suffix": shard or day, **columns,
    }


def test_session_shards_select_by_prefix(spark, odd, tmp_path):
    table = str(tmp_path / "hits")
    # Collected now: the second load rewrites files the first result reads.
    every = ingest.ingest_session_shards(spark, odd, table).collect()
    intraday = ingest.ingest_session_shards(spark, odd, table, suffix_prefix="intraday").collect()
    assert intraday and all(r.table_suffix.startswith("intraday") for r in intraday)
    assert sorted(intraday) == sorted(r for r in every if r.table_suffix.startswith("intraday"))
    # Rewriting the intraday shards left the daily shards' partitions in place.
    assert spark.read.parquet(table).count() == len(every)


def test_clean_sessions_hold_one_copy_of_each_passing_row(spark, odd, tmp_path):
    quarantine, clean = str(tmp_path / "quarantine"), str(tmp_path / "clean")
    failing = ingest.validate_sessions(spark, odd, quarantine, clean)
    sessions = read_table(spark, odd, "sessions")
    kept = spark.read.parquet(clean)
    key = ingest.SESSION_KEY
    assert kept.groupBy(*key).count().where("count > 1").isEmpty()
    failed_keys = failing.where(F.col("problem") != "repeat").select(*key)
    expected_keys = sessions.select(*key).distinct().join(failed_keys, key, "left_anti")
    assert sorted(kept.select(*key).collect()) == sorted(expected_keys.collect())
    # Every copy but one of a repeated session is reported once.
    copies = sessions.groupBy(*key).count().where("count > 1").select(F.sum(F.col("count") - 1)).first()[0] or 0
    assert failing.where(F.col("problem") == "repeat").count() == copies


def test_shard_names_of_digits_stay_text(spark, tmp_path):
    sessions = [("1", 1, 1, "20211101", (1,), [(1, "PAGE", ("/",), None, None, None, [])], "20211101")]
    data = tmp_path / "data"
    spark.createDataFrame(sessions, schema_of("sessions")).write.parquet(str(data / "sessions.parquet"))
    hits = ingest.ingest_session_shards(spark, str(data), str(tmp_path / "hits"))
    assert [r.table_suffix for r in hits.collect()] == ["20211101"]


def test_whole_sessions_are_moved_once(spark):
    failing, clean = ingest.session_problems(table(spark, "sessions", session(1), session(2)))
    assert not any("hits" in moved for moved in exchanges(failing))
    (moved,) = exchanges(clean)
    assert moved.startswith("rangepartitioning(table_suffix")


def test_each_session_row_is_either_clean_or_set_aside(spark):
    rows = [
        session(1), session(1), session(1), session(2, "20210231"), session(3, shard="20210702"), session(4, hits=0),
        session(5, hits=None), session(5, hits=None), session(6, shard="intraday_20210701"), session(None), session(None),
    ]
    failing, clean = ingest.session_problems(table(spark, "sessions", *rows))
    assert sorted((r.visitId or 0, r.date, r.problem) for r in failing.collect()) == [
        (0, "20210701", "repeat"), (1, "20210701", "repeat"), (1, "20210701", "repeat"), (2, "20210231", "bad_date"),
        (3, "20210701", "misfiled"), (4, "20210701", "no_hits"), (5, "20210701", "no_hits"), (5, "20210701", "repeat"),
    ]
    assert sorted((r.visitId or 0, len(r.hits)) for r in clean.collect()) == [(0, 1), (1, 1), (6, 1)]


def test_copies_that_differ_leave_the_usable_one(spark):
    failing, clean = ingest.session_problems(table(spark, "sessions", session(1, hits=0), session(1, hits=3)))
    assert [r.problem for r in failing.collect()] == ["repeat"]
    assert [len(r.hits) for r in clean.collect()] == [3]


def test_a_shard_without_clean_sessions_is_emptied(spark, tmp_path):
    source, quarantine, clean = (str(tmp_path / name) for name in ("data", "quarantine", "clean"))
    for hits, problems, kept in ((1, [], [1, 2]), (0, ["no_hits"], [2])):
        sessions = table(spark, "sessions", session(1, hits=hits), session(2, "20210702"))
        sessions.write.mode("overwrite").parquet(f"{source}/sessions.parquet")
        spark.catalog.refreshByPath(source)
        failing = ingest.validate_sessions(spark, source, quarantine, clean)
        assert [r.problem for r in failing.collect()] == problems
        assert sorted(r.visitId for r in spark.read.parquet(clean).collect()) == kept


def test_sessions_are_moved_once_before_their_hits_become_rows(spark):
    (moved,) = exchanges(ingest.flatten_session_hits(table(spark, "sessions", session(1), session(2))))
    assert moved.startswith("rangepartitioning(table_suffix") and "hits" in moved


def test_equal_hits_count_once(spark):
    hit = (1, "PAGE", ("/",), None, None, None, None)
    other = (1, "EVENT", None, None, ("add",), None, [("e", "1"), ("f", "2")])
    rows = [
        session(1, hits=2), session(1, hits=2), session(2, hits=0), session(3, hits=None),
        session(4, hits=None) | {"hits": [hit, hit, other]}, session(4, hits=None) | {"hits": [hit]},
        session(None), session(None), session(5, shard="intraday_20210701"),
    ]
    hits = ingest.flatten_session_hits(table(spark, "sessions", *rows))
    assert hits.columns == ingest.HIT_COLUMNS
    assert sorted((r.visitId or 0, r.hitNumber, r.type, r.page_path or "", r.n_experiments) for r in hits.collect()) == [
        (0, 1, "PAGE", "/", 0), (1, 1, "PAGE", "/", 0), (1, 2, "PAGE", "/", 0),
        (4, 1, "EVENT", "", 2), (4, 1, "PAGE", "/", 0), (5, 1, "PAGE", "/", 0),
    ]
