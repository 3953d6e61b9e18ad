"""Operators on small rows built here, including odd rows (nulls, repeats, ties)."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trendlake.operators import analytics, categories, cleaning, conform
from trendlake.schemas import CSV_COLUMNS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
CSV_SCHEMA = ", ".join(f"{c} string" for c in CSV_COLUMNS) + ", region string, source_file string, landed_at timestamp"


def csv_line(video_id, date, views, likes="10", region="us", landed=T0, channel="ch", title="t",
             category="1", dislikes="1", comments="2"):
    values = {c: None for c in CSV_COLUMNS}
    values.update(video_id=video_id, trending_date=date, title=title, channel_title=channel, category_id=category,
                  views=views, likes=likes, dislikes=dislikes, comment_count=comments, comments_disabled="FALSE")
    return tuple(values[c] for c in CSV_COLUMNS) + (region, "region=us/date=x/hour=00/f.csv", landed)


def silver_of(spark, lines, regions=("us", "gb", "ca", "in")):
    df = spark.createDataFrame(lines, CSV_SCHEMA)
    return cleaning.statistics_silver_rows(conform.conform_csv(df), regions, T0)


def test_clean_filters_and_ratios(spark):
    rows = silver_of(spark, [
        csv_line(None, "24.01.03", "100"),                     # no key: dropped
        csv_line("", "24.01.03", "200", likes="20", comments="10", dislikes="2"),  # empty id stays
        csv_line("a", "24.01.03", "0", region=" US "),          # zero views: ratios 0.0
        csv_line("b", "24.01.03", "100", region="de"),          # region outside the list
        csv_line("c", "junk", None, likes=None),               # null counters become 0
    ]).orderBy("video_id").collect()
    assert [r.video_id for r in rows] == ["", "a", "c"]
    assert (rows[0].like_ratio, rows[0].engagement_rate) == (10.0, 16.0)
    assert rows[1].region == "us" and rows[1].like_ratio == 0.0
    assert rows[2].views == 0 and rows[2].likes == 0 and rows[2].trending_date_parsed is None


def test_latest_version_wins_and_ties_are_stable(spark):
    later = T0 + dt.timedelta(hours=5)
    lines = [csv_line("v", "24.01.03", "100", landed=T0), csv_line("v", "24.01.03", "300", landed=later),
             csv_line("v", "24.01.03", "200", landed=later), csv_line("w", "24.01.03", "5"),
             csv_line("w", "24.01.03", "5")]
    first = Counter(tuple(r) for r in silver_of(spark, lines).collect())
    again = Counter(tuple(r) for r in silver_of(spark, lines[::-1]).repartition(3).collect())
    assert first == again
    by_id = {r[0]: r for r in first}
    assert by_id["v"][7] == 300 and len(first) == 2


def test_latest_snapshots_is_idempotent(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_snapshots.parquet")
    once = cleaning.latest_snapshots(silver)
    twice = cleaning.latest_snapshots(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def category_doc(path, date, modified, items, region="us"):
    return (path, region, date, modified, items)


DOC_SCHEMA = ("path string, region string, date string, modified_at timestamp, "
              "items array<struct<kind string, etag string, id string, "
              "snippet struct<channelId string, title string, assignable boolean, localizedTitle string>>>")


def item(i, title):
    return ("k", "e", i, ("c", title, True, None))


def test_dimension_and_names(spark):
    docs = spark.createDataFrame([
        category_doc("region=us/date=2024-03-01/us.json", "2024-03-01", T0, [item("1", "Old")]),
        category_doc("region=us/date=2024-03-02/us.json", "2024-03-02", T0,
                     [item("1", "Music"), item("2", "Film"), item("1", "Music 2"), item(None, "x"), item("y", "z")]),
        category_doc("region=gb/date=2024-03-02/gb.json", "2024-03-02", T0, [item("3", "Games")], region="GB"),
        category_doc("region=gb/date=2024-03-03/gb.json", "2024-03-03", T0, [], region="gb"),
    ], DOC_SCHEMA)
    dim = categories.category_dimension(docs)
    assert sorted(map(tuple, dim.collect())) == [(1, "us", "Music 2"), (2, "us", "Film"), (3, "gb", "Games")]
    facts = spark.createDataFrame([(1, "us", "a"), (3, "us", "b"), (None, "us", "c"), (3, "gb", "d"), (1, "us", "e")],
                                  "category_id bigint, region string, video_id string")
    named = {r.video_id: r.category_name for r in categories.with_category_names(facts, dim).collect()}
    assert named == {"a": "Music 2", "b": "Unknown Category 3", "c": None, "d": "Games", "e": "Music 2"}


def test_file_report_and_flatten(spark):
    docs = spark.createDataFrame([
        category_doc("region=us/d/us.json", "d", T0, [item("1", "A"), item("1", "B"), item(None, "n"), item(None, "m")]),
        category_doc("region=gb/d/gb.json", "d", T0, None),
        category_doc("region=ca/d/ca.json", "d", T0, []),
    ], DOC_SCHEMA)
    report = {r.path: (r.status, r.error, r.rows, r.all_failed) for r in categories.file_load_report(docs).collect()}
    assert report["region=us/d/us.json"] == ("ok", None, 3, False)
    assert report["region=gb/d/gb.json"] == ("error", "unreadable", 0, False)
    assert report["region=ca/d/ca.json"] == ("error", "no items", 0, False)
    rows = categories.flatten_category_items(docs, T0).collect()
    assert sorted((r.id, r.snippet_title) for r in rows if r.id) == [("1", "B")]
    assert len(rows) == 3 and {r.region for r in rows} == {"us"}


def dated_rows(spark, triples):
    return spark.createDataFrame(
        [(v, r, d, 10, 1, 1, "ch", 0.0) for v, r, d in triples],
        "video_id string, region string, trending_date_parsed date, views bigint, likes bigint, "
        "comment_count bigint, channel_title string, engagement_rate double")


def test_streaks_against_brute_force(spark):
    days = [1, 2, 3, 5, 6, 9, 10, 11]
    triples = [("a", "us", dt.date(2024, 3, d)) for d in days] + [("b", "us", dt.date(2024, 3, 4))]
    got = {(r.video_id, r.region): (r.streak_start, r.streak_days, r.runs)
           for r in analytics.trending_streaks(dated_rows(spark, triples)).collect()}
    assert got[("a", "us")] == (dt.date(2024, 3, 1), 3, 3)
    assert got[("b", "us")] == (dt.date(2024, 3, 4), 1, 1)


def test_region_overlap_against_brute_force(spark):
    d = dt.date(2024, 3, 1)
    triples = [("a", "us", d), ("a", "gb", d), ("b", "us", d), ("c", "ca", d), ("a", "ca", d), ("b", "gb", d)]
    got = {(r.region_a, r.region_b): (r.shared, r.union_count)
           for r in analytics.region_overlap(dated_rows(spark, triples)).collect()}
    sets = defaultdict(set)
    for v, r, _ in triples:
        sets[r].add(v)
    expected = {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
                for a in sets for b in sets if a < b}
    assert got == expected


def test_tags_normalised(spark):
    df = spark.createDataFrame([("v", "us", '"Funny"|funny| CATS |[none]||"x""y"'), ("w", "us", "cats")],
                               "video_id string, region string, tags string")
    got = {r.tag: (r.videos, r.snapshots) for r in analytics.tag_frequency(df).collect()}
    assert got == {"funny": (1, 1), "cats": (2, 2), 'x""y': (1, 1)}


def test_api_items_in_three_spellings_give_identical_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/api_responses.parquet").where(F.array_size("items") > 0).limit(3)
    nested = docs.select("region", "date", F.col("_pipeline_metadata.ingestion_timestamp").alias("_ingested"),
                         F.explode("items").alias("item")).select("region", "date", "_ingested", "item.*")
    leaves = [("id",), ("snippet", "title"), ("snippet", "channelTitle"), ("snippet", "categoryId"),
              ("snippet", "publishedAt"), ("snippet", "description"), ("snippet", "tags"),
              ("snippet", "thumbnails", "default", "url"), ("statistics", "viewCount"),
              ("statistics", "likeCount"), ("statistics", "dislikeCount"), ("statistics", "commentCount")]

    def flat(sep):
        cols = [F.col(".".join(p)).alias(sep.join(p)) for p in leaves]
        return nested.select("region", "date", "_ingested", *cols)

    expected = Counter(map(tuple, conform.conform_api_items(nested).collect()))
    assert Counter(map(tuple, conform.conform_api_items(flat(".")).collect())) == expected
    assert Counter(map(tuple, conform.conform_api_items(flat("__")).collect())) == expected
    partial = flat("__").drop("statistics__dislikeCount", "snippet__tags")
    rows = conform.conform_api_items(partial).collect()
    assert all(r.dislikes is None and r.tags is None for r in rows) and len(rows) == sum(expected.values())


def test_flattening_names_and_collisions(spark):
    import pytest
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("snippet", T.StructType([
                               T.StructField("title", T.StringType()),
                               T.StructField("newField", T.StructType([T.StructField("x", T.LongType())]))]))])
    df = spark.createDataFrame([(("1", ("t", (5,))),)], T.StructType([T.StructField("item", schema)]))
    row = df.select(*categories.flattened("item", schema)).first()
    assert row.asDict() == {"id": "1", "snippet_title": "t", "snippet_newField_x": 5}
    clash = T.StructType(schema.fields + [T.StructField("snippet_title", T.StringType())])
    with pytest.raises(ValueError, match="snippet_title"):
        categories.flattened("item", clash)


def test_conform_any_picks_the_shape(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/api_responses.parquet")
    lines = spark.read.parquet(f"{sf001}/trend_csv_rows.parquet")
    assert conform.conform_any(docs).count() == conform.conform_api(docs).count()
    assert conform.conform_any(lines).count() == lines.count()
    items = docs.select("region", "date", F.col("_pipeline_metadata.ingestion_timestamp").alias("_ingested"),
                        F.explode("items").alias("item")).select("region", "date", "_ingested", "item.*")
    assert conform.conform_any(items).count() == conform.conform_api(docs).count()
