"""Calendar helpers on edge cases: leap days, Saturday weeks, strict text dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from resalytics.functions import dates


def one(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_saturday_week_for_every_weekday(spark):
    days = [dt.date(2024, 3, 2) + dt.timedelta(days=i) for i in range(8)]  # Saturday to next Saturday
    got = one(spark, dates.saturday_week("d"), [(d,) for d in days], "d date")
    assert got == [dt.date(2024, 3, 2)] * 7 + [dt.date(2024, 3, 9)]


def test_month_start_and_add_years_on_leap_day(spark):
    rows = [(dt.date(2024, 2, 29),), (dt.date(2023, 12, 31),)]
    assert one(spark, dates.month_start("d"), rows, "d date") == [dt.date(2024, 2, 1), dt.date(2023, 12, 1)]
    assert one(spark, dates.add_years("d"), rows, "d date") == [dt.date(2025, 2, 28), dt.date(2024, 12, 31)]


def test_strict_text_dates(spark):
    texts = ["20240229", "20230229", "2024022", "2024-02-29", None, " 20240101"]
    got = one(spark, dates.parse_yyyymmdd("s"), [(t,) for t in texts], "s string")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]
    dmy = ["1/2/2024", "01/02/2024", "31/2/2024", "2024/02/01", ""]
    got = one(spark, dates.parse_dmy("s"), [(t,) for t in dmy], "s string")
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 2, 1), None, None, None]
    iso = ["2024-02-29", "2024-02-29T23:59:59", "2024-02-29T25:00:00", "2024-02-30", "2024-02-29 10:00:00"]
    got = one(spark, dates.parse_iso_leading_date("s"), [(t,) for t in iso], "s string")
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), None, None, None]


def test_elapsed_calendar_units(spark):
    rows = [
        (dt.datetime(2025, 2, 28, 10), dt.datetime(2024, 2, 29, 10)),  # anniversary of a leap day
        (dt.datetime(2025, 2, 28, 9), dt.datetime(2024, 2, 29, 10)),
        (dt.datetime(2024, 1, 1, 0), dt.datetime(2023, 12, 31, 23)),
    ]
    schema = "a timestamp, b timestamp"
    assert one(spark, dates.whole_years("a", "b"), rows, schema) == [1, 0, 0]
    assert one(spark, dates.months_crossed("a", "b"), rows, schema) == [12, 12, 1]
    assert one(spark, dates.whole_elapsed_days("a", "b"), rows, schema) == [365, 364, 0]
    assert one(spark, dates.whole_months("a", "b"), rows, schema) == [12, 11, 0]
    short = [
        (dt.datetime(2023, 2, 28, 10), dt.datetime(2023, 1, 31, 10)),  # February lacks the day: its last one counts
        (dt.datetime(2023, 3, 30, 10), dt.datetime(2023, 1, 31, 10)),
        (dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 31, 10)),
    ]
    assert one(spark, dates.whole_months("a", "b"), short, schema) == [1, 1, -1]


def test_utc_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(0,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert [r[0] for r in df.select(dates.utc_date("t")).collect()] == [dt.date(1970, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
