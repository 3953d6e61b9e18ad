"""Files of any shape in one raw folder: what each gives, and what damaged ones do to the rest."""

import json
import os

import pytest

from trendlake.plans import mixed_folder_job
from trendlake.plans.mixed_folder_job import file_shapes, load_mixed_folder
from trendlake.schemas import CSV_COLUMNS
from trendlake.session import new_run_folder, setting

ITEM = {"id": "v1", "snippet": {"title": "a, \"b\"", "tags": ["x", "y"]}, "statistics": {"viewCount": "12"}}
HEADER = ",".join(CSV_COLUMNS) + "\n"


def csv_line(video, views, title='"two\nlines, ""quoted"""'):
    values = dict.fromkeys(CSV_COLUMNS, "") | {"video_id": video, "trending_date": "24.01.03", "title": title, "views": views}
    return ",".join(values.values()) + "\n"


def land(spark, files):
    """Write made-up files; names and folders say nothing of their shape."""
    root = new_run_folder(spark, "test-mixed").removeprefix("file:")
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as out:
            out.write(text)
    return root


def test_content_alone_tells_the_shape(spark, caplog):
    at = "region=US/date=2024-03-01/hour=05"
    document = json.dumps({"items": [ITEM, ITEM | {"id": None}], "_pipeline_metadata": {"ingestion_timestamp": "2024-03-01T05:00:00Z"}}, indent=1)
    flat = json.dumps({"id": "v2", "snippet.title": "t", "snippet.tags": ["x"], "statistics.viewCount": "7"})
    wanted = {
        f"{at}/a.txt": (HEADER + csv_line("v3", "5") + csv_line("v3", "9") + csv_line("", "x"), "csv", 3, 1, 9),
        f"{at}/b+ä %41.csv": (document, "document", 2, 1, 12),
        f"{at}/c.json": (flat, "flat", 1, 1, 7),
        f"{at}/d.json": (f"{flat}\n\n{flat.replace('v2', 'v4')}\n", "flat", 2, 2, 7),
        f"{at}/e.json": ('{"kind": "list", "_pipeline_metadata": {}}', "document", 0, 0, None),
        f"{at}/f.json": (HEADER, "csv", 0, 0, None),
        f"{at}/g.json": (document[:80], "damaged", 0, 0, None),
        f"{at}/h.json": (f"{flat}\n{flat[:20]}", "damaged", 0, 0, None),
        f"{at}/i.json": ("", "damaged", 0, 0, None),
        f"{at}/j.csv": (HEADER + csv_line("v5", "1")[:40], "damaged", 0, 0, None),
        f"{at}/l.csv": (HEADER + csv_line("v5", "1")[:20], "damaged", 0, 0, None),
        f"{at}/m.json": (2 * ('{"items": []}' + "\n"), "damaged", 0, 0, None),
        f"{at}/k.csv": ("hello", "damaged", 0, 0, None),
    }
    root, silver = land(spark, {path: w[0] for path, w in wanted.items()}), new_run_folder(spark, "test-silver")
    rows = load_mixed_folder(spark, root, silver, database=None, run_ts="2024-04-01").collect()
    assert {r.path: tuple(r)[1:5] for r in rows} == {path: w[1:] for path, w in wanted.items()}
    assert all((r.error is not None) == (r.shape == "damaged") for r in rows)
    alerts = [r.message for r in caplog.records if "damaged" in r.message]
    assert len(alerts) == 1 and all(f"{at}/{name}" in alerts[0] for name in ("g.json", "h.json", "i.json", "j.csv", "k.csv"))
    loaded = {(r.video_id, r.region, str(r.trending_date_parsed), r.views) for r in spark.read.parquet(silver).collect()}
    assert loaded == {("v1", "us", "2024-03-01", 12), ("v2", "us", "2024-03-01", 7), ("v4", "us", "2024-03-01", 7), ("v3", "us", "2024-03-01", 9)} \
        | {r for r in loaded if r[0] == ""}


def test_a_folder_of_damaged_files_fails(spark):
    root = land(spark, {"region=us/date=2024-03-01/a.json": "{", "region=us/date=2024-03-01/b.json": ""})
    with pytest.raises(ValueError, match="all 2 files"):
        load_mixed_folder(spark, root, new_run_folder(spark, "test-silver"), database=None)


def test_shapes_are_told_where_files_are_read(spark):
    flat, document = '{"id": "v1", "snippet.title": "t"}', '{"items": []}'
    wanted = {
        "a": (f" \n\n  {flat}\n \n\n{flat} \n  \n", "flat"), "b": (f"\n \n{flat}\n  \n{flat[:9]}\n", "damaged"), "c": (f"\n{document}\n \n", "document"),
        "d": (f"{document}\n\n{document}", "damaged"), "e": (f"{flat} trailing", "flat"), "f": (" \n \n", "damaged"), "g": ("", "damaged"),
        "h": (HEADER + csv_line("v1", "1"), "csv"), "i": (HEADER + csv_line("v1", "1", '"open'), "damaged"), "j": ("{\n" + flat[1:], "flat"),
    }
    shapes = file_shapes(spark, land(spark, {path: text for path, (text, _) in wanted.items()}))
    plan = shapes._jdf.queryExecution().executedPlan().toString()
    assert "_text" in plan and plan.rindex("Exchange") < plan.index("_text")  # contents are never shuffled
    assert {r.path: r.shape for r in shapes.collect()} == {path: shape for path, (_, shape) in wanted.items()}


def test_rows_of_many_small_files_are_gathered_in_few(spark, monkeypatch):
    given = []
    monkeypatch.setattr(mixed_folder_job, "load_conformed", lambda spark, rows, path, **options: given.append(len(rows.inputFiles())))
    line = HEADER + csv_line("v1", "1")
    # So each file is read by a task of its own.
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        rows = load_mixed_folder(spark, land(spark, {f"region=us/date=2024-03-01/{i}.csv": line for i in range(40)}), new_run_folder(spark, "test-silver")).collect()
    assert given[0] < 10 and len(rows) == 40 and all((r.shape, r.rows, r.videos, r.max_views) == ("csv", 1, 1, 1) for r in rows)
