"""The whole daily run, as plain function calls: ingest outcome, landing, silver,
categories, quality gate, gold publish and the closing notification."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.categories import category_dimension
from trendlake.operators.cleaning import latest_snapshots
from trendlake.operators.ingestion import alert_failed_runs, run_outcomes
from trendlake.plans import categories_job, gold_job, io_jobs, silver_table, statistics_job
from trendlake.schemas import API_DOCUMENT
from trendlake.sources.files import read_json_documents

log = logging.getLogger(__name__)

STEP_SCHEMA = "step string, ok boolean, rows bigint, detail string"


def run_daily(spark: SparkSession, fetch_log: DataFrame, documents: DataFrame, csv_lines: DataFrame,
              category_docs: DataFrame, existing_silver: DataFrame, root: str, run_ts,
              gate_limits: dict | None = None) -> DataFrame:
    """Run every stage of one day into ``root`` and report one row per step.

    Stages: decide the ingestion outcome (alerting on runs with no
    successful region), land the fetched documents as raw files, build
    silver from the landed files and the CSV lines and merge it into the
    existing silver table, load the newest day's category files, gate on
    quality and publish gold only when the gate passes.
    """
    steps = []
    outcomes = run_outcomes(fetch_log)
    failed_runs = alert_failed_runs(outcomes)
    runs = outcomes.count()
    steps.append(("ingest", failed_runs < runs, runs, f"{failed_runs} runs failed in every region"))

    raw_root = f"{root}/raw/statistics"
    landed = io_jobs.land_documents(documents, raw_root)
    io_jobs.land_category_documents(categories_job.latest_versions(category_docs), f"{root}/raw/categories")
    steps.append(("land_raw", True, landed, raw_root))

    silver_path = f"{root}/silver/clean_statistics"
    table_name = silver_table.create_silver_table(spark, existing_silver, silver_path)
    landed_docs = read_json_documents(spark, raw_root, API_DOCUMENT)
    staged = f"{root}/silver/new_statistics"
    counts = statistics_job.run_statistics_to_silver(spark, csv_lines, landed_docs, staged, run_ts=run_ts,
                                                     database=None)
    if counts.get("written"):
        silver_table.merge_into_table(spark, table_name, statistics_job.read_silver(spark, staged), f"{root}/silver/merged")
    steps.append(("silver_statistics", True, int(counts.get("written", 0)), str(counts.get("warnings", {}))))

    last_day = category_docs.agg(F.max("date")).first()[0]
    try:
        rows, _ = categories_job.category_rows_for_date(category_docs, last_day, run_ts)
        table = categories_job.write_category_partitions(spark, rows, f"{root}/silver/clean_reference_data")
        steps.append(("silver_categories", True, table.count(), f"date {last_day}"))
    except Exception as exc:
        steps.append(("silver_categories", False, 0, str(exc)))

    silver = silver_table.silver_table(spark, table_name)
    report, summary = gold_job.gated_publish(
        spark, lambda: silver, latest_snapshots(silver), category_dimension(category_docs),
        f"{root}/gold", run_ts, gate_limits)
    steps.append(("quality_gate", summary["quality_passed"], summary["checks_total"],
                  f"{summary['checks_passed']} of {summary['checks_total']} checks passed"))
    published = report.collect()
    steps.append(("publish_gold", all(r["published"] for r in published),
                  sum(r["rows_written"] for r in published), ", ".join(r["table_name"] for r in published
                                                                       if r["published"]) or "nothing published"))

    ok = all(s[1] for s in steps)
    message = f"daily run {'succeeded' if ok else 'finished with failures'}: " + "; ".join(
        f"{s[0]}={'ok' if s[1] else 'failed'}" for s in steps)
    (log.info if ok else log.warning)(message)
    steps.append(("notify", True, len(steps), message))
    return spark.createDataFrame(steps, STEP_SCHEMA)
