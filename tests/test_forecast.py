"""Forecasts of next-day views: which rows count, how close they come, and that repeats change nothing."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trendlake import queries as Q
from trendlake.operators.forecast import Growth, daily_views, fit_growth, forecast_views

AS_OF = dt.date(2024, 3, 15)


def conformed(spark, *made):
    """Rows made up for the test: (video, day of March, views)."""
    return spark.createDataFrame([(v, dt.date(2024, 3, d) if d else None, n) for v, d, n in made], "video_id string, trending_date_parsed date, views long")


def forecast(rows, as_of=AS_OF):
    days = daily_views(rows, as_of)
    return {r.video_id: r for r in forecast_views(days, fit_growth(days), as_of).collect()}


def test_growth_is_recovered_from_exact_curves(spark):
    curve = lambda start, day: int(start * (day + 3) ** 0.8)
    rows = conformed(spark, *[(f"v{i}", 1 + day, curve(10**6 * (i + 1), day)) for i in range(20) for day in range(0, 10, 1 + i % 3)])
    growth = fit_growth(daily_views(rows, AS_OF))
    assert growth.head_start == 3 and growth.pace == pytest.approx(0.8, rel=1e-3)
    assert forecast(rows)["v0"].predicted_views == pytest.approx(curve(10**6, 15), rel=0.01)


def test_only_believable_rows_up_to_the_date_count(spark):
    rows = conformed(spark, ("a", 3, 10), ("a", 3, 12), ("a", 16, 99), ("b", 16, 5), ("c", 4, 0), ("c", 5, None), (None, 5, 5), ("d", None, 5), ("e", 15, 60_000_000_000))
    found = forecast(rows)
    assert {v: tuple(r)[1:] for v, r in found.items()} == {"a": (dt.date(2024, 3, 3), 12, 12.0)}
    assert forecast(rows.limit(0)) == {}
    assert fit_growth(daily_views(rows, AS_OF)) == Growth(1, 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("day", [10, 15, 22])
def test_forecasts_beat_the_last_count(spark, data_root, folder, day):
    as_of = dt.date(2024, 3, day)
    given = Q.conform_csv_records(spark, f"{data_root}/{folder}").select("video_id", "trending_date_parsed", "views").cache()
    found = forecast(given, as_of)
    actual = {r[0]: r[1] for r in given.where(F.col("trending_date_parsed") == F.lit(as_of + dt.timedelta(days=1)))
              .where("views BETWEEN 1 AND 50000000000").groupBy("video_id").agg(F.max("views")).collect()}
    both = [(found[v], n) for v, n in actual.items() if v in found]
    error = sum(abs(math.log(r.predicted_views / n)) for r, n in both)
    naive = sum(abs(math.log(r.last_views / n)) for r, n in both)
    print(folder, day, len(both), error / naive)
    assert error <= 0.8 * naive
    again = forecast(given.union(given).repartition(7).where(F.col("trending_date_parsed") <= F.lit(as_of)), as_of)
    assert again.keys() == found.keys()
    assert all(tuple(r)[:3] == tuple(again[v])[:3] and again[v].predicted_views == pytest.approx(r.predicted_views, rel=1e-6) for v, r in found.items())
