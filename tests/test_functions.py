"""Scalar parsing and arithmetic rules, on small hand-built values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlake.functions import (flag, has_fraction, region_from_path, rounded_percentage, trend_date,
                                 url_decoded, whole_number)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    values = ["x", "12.7", " 12 ", "+5", "-3", "12\n", "99999999999999999999", "", None, "1,204", "n/a", "12.", "007"]
    assert one_column(spark, values, whole_number) == [None, 12, 12, 5, -3, None, None, None, None, None, None,
                                                       None, 7]


def test_fraction_flag(spark):
    assert one_column(spark, ["12.7", "12", " 3.0 ", "x.5"], has_fraction) == [True, False, True, False]


def test_flags(spark):
    values = ["TRUE", "false", " t ", "Yes", "n", "1", "0", "maybe", None, ""]
    assert one_column(spark, values, flag) == [True, False, True, True, False, True, False, None, None, None]


def test_trend_date(spark):
    values = ["17.14.11", "2024-01-05T01:02:03Z", "99.01.01", "24.07.17", "24.31.02", "junk", "2024-02-30",
              "2024-03-05 10:00", "2024-03-05", "2024-03-05x", "17.14.11\n", None, ""]
    assert one_column(spark, values, trend_date) == [
        dt.date(2017, 11, 14), dt.date(2024, 1, 5), dt.date(2099, 1, 1), None, None, None, None,
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None]


@pytest.mark.parametrize("n,d,places,expected", [
    (20, 200, 4, 10.0), (32, 200, 4, 16.0), (1, 8, 0, 13.0), (-1, 8, 0, -13.0), (1, 3, 4, 33.3333),
    (2, 3, 4, 66.6667), (300, 400, 2, 75.0), (5, 0, 2, None), (1, 16, 2, 6.25), (1, 160000, 4, 0.0006),
])
def test_rounded_percentage(spark, n, d, places, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(rounded_percentage(F.col("n"), F.col("d"), places)).first()[0] == expected


def test_region_from_path_and_decode(spark):
    paths = ["region=gb/date=2024-03-01/gb_category_id.json", "manual uploads/region= US /x.json", "date=x/file.json"]
    assert one_column(spark, paths, region_from_path) == ["gb", "us", "unknown"]
    assert one_column(spark, ["a%20b+c", "region%3Dus", "%zz"], url_decoded) == ["a b c", "region=us", "%zz"]


def test_utc_dates_ignore_the_session_time_zone(spark):
    from trendlake.functions import utc_date, utc_midnight
    instant = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant, dt.date(2024, 3, 1))], "t timestamp, d date")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date("t").alias("day"), F.unix_seconds(utc_midnight("d")).alias("s")).first()
            assert row.day == dt.date(2024, 3, 1) and row.s == 1709251200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
