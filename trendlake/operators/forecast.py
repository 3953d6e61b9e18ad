"""Next-day view counts of trending videos, from how videos have grown so far.

Views grow fast when a video starts trending and ever more slowly later. Between
two ages ``a`` and ``b`` (days since the first trending day) the logarithm of the
views grows by about ``pace * (ln(b + head_start) - ln(a + head_start))``.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ages in days that a video may be taken to have when it starts trending.
HEAD_STARTS = (1, 2, 3, 5, 8, 13, 21)
MAX_VIEWS = 50_000_000_000


class Growth(NamedTuple):
    """How the views of a typical video grow with its age."""

    head_start: int
    pace: float

    def between(self, age: Column, later: Column) -> Column:
        """The growth of the logarithm of the views from one age to a later one."""
        return self.pace * _stretch(age, later, self.head_start)


def _stretch(age: Column, later: Column, head_start: int) -> Column:
    return F.log((later + head_start) / (age + head_start))


def daily_views(conformed: DataFrame, as_of: dt.date) -> DataFrame:
    """The views of each video on each date up to ``as_of``, the largest of all regions, and its age then.

    Rows without a video, a date or a believable count are left out.
    """
    believable = F.col("video_id").isNotNull() & F.col("views").between(1, MAX_VIEWS) & (F.col("trending_date_parsed") <= F.lit(as_of))
    days = conformed.where(believable).groupBy("video_id", F.col("trending_date_parsed").alias("date")).agg(F.max("views").alias("views"))
    return days.withColumn("age", F.date_diff("date", F.min("date").over(Window.partitionBy("video_id"))))


def fit_growth(days: DataFrame) -> Growth:
    """Learn the growth of a typical video from all pairs of successive dates.

    Pairs with the same two ages are reduced to their median first, so a few
    absurd counts change nothing. The head start is the one that fits these
    medians best by least squares. Without any pair, views are taken to stay.
    """
    before = Window.partitionBy("video_id").orderBy("date")
    pairs = days.select(F.lag("age").over(before).alias("earlier"), "age", F.log(F.col("views") / F.lag("views").over(before)).alias("growth"))
    typical = (pairs.where("earlier IS NOT NULL").groupBy("earlier", "age")
               .agg(F.count(F.lit(1)).alias("pairs"), F.percentile_approx("growth", 0.5).alias("growth")))

    def fit(head_start):
        x = _stretch(F.col("earlier"), F.col("age"), head_start)
        xy, xx = F.sum(F.col("pairs") * x * F.col("growth")), F.sum(F.col("pairs") * x * x)
        return F.struct((xy * xy / xx).alias("explained"), F.lit(head_start).alias("head_start"), (xy / xx).alias("pace"))

    best = typical.agg(F.greatest(*[fit(h) for h in HEAD_STARTS]).alias("best")).first()["best"]
    return Growth(HEAD_STARTS[0], 0.0) if best["pace"] is None else Growth(best["head_start"], best["pace"])


def forecast_views(days: DataFrame, growth: Growth, as_of: dt.date) -> DataFrame:
    """For each video its latest date and views, and the views to expect on the day after ``as_of``."""
    last = days.groupBy("video_id").agg(F.max("date").alias("last_date"), F.max_by("views", "date").alias("last_views"), F.max("age").alias("age"))
    then = F.col("age") + F.date_diff(F.lit(as_of + dt.timedelta(days=1)), "last_date")
    return last.select("video_id", "last_date", "last_views", (F.col("last_views") * F.exp(growth.between(F.col("age"), then))).alias("predicted_views"))
