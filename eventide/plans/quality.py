"""Quality jobs: the sixteen checks, the scan and its results table, and
the seventeen data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import quality
from eventide.plans import common
from eventide.plans.common import DEFAULT_NOW, open_tables
from eventide.session import in_parallel, new_run_dir, stage
from eventide.sinks.scans import record_scan


def _run_checks(spark, folder, kind, now=DEFAULT_NOW):
    t = open_tables(spark, folder)
    checks = [c for c in quality.SCAN_CHECKS if c.kind == kind]
    serving = common.serving_tables(t)
    return quality.scan({k: v for k, v in serving.items()
                         if k in {c.table for c in checks}}, now, checks), checks


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    res, _ = _run_checks(spark, folder, "row_count")
    return res.select("table_name", F.col("observed_value").cast("bigint").alias("row_count"),
                      (F.col("outcome") == "pass").alias("passed"))


def _column_check(spark, folder, kind, metric):
    res, checks = _run_checks(spark, folder, kind)
    column = F.regexp_extract("check_name", r"\(([^)]*)\)", 1)
    return res.select("table_name", column.alias("column_name"),
                      F.col("observed_value").cast("bigint").alias(metric),
                      (F.col("outcome") == "pass").alias("passed"))


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    return _column_check(spark, folder, "missing", "missing_count")


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _column_check(spark, folder, "duplicates", "duplicate_count")


def check_valid_values(spark: SparkSession, folder: str) -> DataFrame:
    return _column_check(spark, folder, "valid_values", "invalid_count")


def check_valid_min(spark: SparkSession, folder: str) -> DataFrame:
    return _column_check(spark, folder, "valid_min", "invalid_count")


def check_freshness(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    t = open_tables(spark, folder)
    return (quality.freshness(common.events_realtime(t), "occurred_at", now)
            .select(F.lit("events_realtime").alias("table_name"), "newest", "age_seconds",
                    "passed"))


def serving_freshness_by_producer(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    t = open_tables(spark, folder)
    return quality.freshness_by(common.events_realtime(t), "occurred_at", "producer", now)


def quality_scan(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """All sixteen checks; each serving table is computed once and written to
    the checkpoint folder, then scanned by its fused and duplicate checks."""
    t = open_tables(spark, folder)
    serving = in_parallel({name: (lambda df=df, name=name: stage(spark, df, name))
                           for name, df in common.serving_tables(t).items()})
    return quality.scan(serving, now)


def scan_results(spark: SparkSession, folder: str, scan_id: str = "scan-1",
                 now=DEFAULT_NOW, path: str | None = None) -> DataFrame:
    """Appends this scan's outcomes to the results table at ``path`` (by default
    a new one); returns them."""
    results = quality_scan(spark, folder, now)
    return record_scan(spark, results, scan_id, now, path or new_run_dir(spark, "scan-results"))


def test_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_failures(common.models(open_tables(spark, folder)))


def test_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_failures(common.models(open_tables(spark, folder)))


def test_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    m = common.models(open_tables(spark, folder))
    test = quality.ACCEPTED_TESTS[0]
    return quality.accepted_values_failures(m[test.table], test.column, test.values)
