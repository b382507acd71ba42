"""Model jobs: staging views, marts, publication and the tested refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import marts, quality
from eventide.plans import common
from eventide.plans.common import DEFAULT_NOW, open_tables
from eventide.session import in_parallel, new_run_dir, stage
from eventide.sinks.models import materialize


def stg_events(spark: SparkSession, folder: str) -> DataFrame:
    return marts.stg_events(common.events_realtime(open_tables(spark, folder)))


def fct_event_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_event_hourly(stg_events(spark, folder))


def events_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    return marts.events_by_producer(common.events_realtime(open_tables(spark, folder)))


def producer_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return marts.producer_latency_quantiles(stg_events(spark, folder))


# Model graph: name -> (kind, parents, distribution key).
MODELS = {
    "stg_events": ("view", ["events_realtime"], None),
    "stg_orders": ("view", ["orders_current"], None),
    "stg_customers": ("view", ["customers_current"], None),
    "fct_event_hourly": ("table", ["stg_events"], "event_hour"),
    "dim_customer_orders": ("table", ["stg_customers", "stg_orders"], "customer_id"),
}


def _build(name: str, built: dict[str, DataFrame]) -> DataFrame:
    if name == "stg_events":
        return marts.stg_events(built["events_realtime"])
    if name == "stg_orders":
        return marts.stg_orders(built["orders_current"])
    if name == "stg_customers":
        return marts.stg_customers(built["customers_current"])
    if name == "fct_event_hourly":
        return marts.fct_event_hourly(built["stg_events"])
    return marts.dim_customer_orders(built["stg_customers"],
                                     marts.order_summary(built["stg_orders"]))


def publish_models(spark: SparkSession, serving: dict[str, DataFrame], buckets: int = 3,
                   only=None) -> dict[str, DataFrame]:
    """Publish the models in dependency order; returns the published objects.
    ``only`` limits publication to some models (their parents must be
    available)."""
    built = dict(serving)
    root = new_run_dir(spark, "marts")
    for name, (kind, _parents, key) in MODELS.items():
        if only is not None and name not in only:
            continue
        df = _build(name, built)
        built[name] = materialize(spark, df, name, kind, key, buckets,
                                  location=f"{root}/{name}" if kind == "table" else None)
    return built


def model_materialize(spark: SparkSession, folder: str, buckets: int = 3) -> DataFrame:
    """Publish the five models and report their kind and row counts."""
    t = open_tables(spark, folder)
    serving = in_parallel({name: (lambda df=df, name=name: stage(spark, df, name))
                           for name, df in common.serving_tables(t).items()})
    built = publish_models(spark, serving, buckets)
    out = None
    for name, (kind, _p, _k) in MODELS.items():
        part = built[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model_name"), F.lit(kind).alias("kind"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# Models by dependency level; models of one level are built side by side.
LEVELS = [["stg_events", "stg_orders", "stg_customers"], ["fct_event_hourly", "dim_customer_orders"]]


def refresh_marts(spark: SparkSession, serving: dict[str, DataFrame], now=DEFAULT_NOW,
                  buckets: int = 3) -> DataFrame:
    """Test sources, build and test each model in dependency order, skip what
    lies downstream of a failure, then scan only if every test passed.

    Returns one row per test and per scan check: (name, kind, status).
    """
    tests = quality.DATA_TESTS
    status: dict[str, str] = {}
    failed: set[str] = set()
    skipped: set[str] = set()
    # the serving tables are read by many tests: compute each once
    serving = in_parallel({name: (lambda df=df, name=name: stage(spark, df, name))
                           for name, df in serving.items()})
    built = dict(serving)
    root = new_run_dir(spark, "marts")

    def test_model(table: str) -> dict[str, int]:
        """Failures of every test of one model, in a single job."""
        mine = [t for t in tests if t.table == table]
        if not mine:
            return {}
        counts = None
        for t in mine:
            part = quality.test_failures(built[table], t).select(F.lit(t.name).alias("name"), "failures")
            counts = part if counts is None else counts.unionByName(part)
        return {r.name: r.failures for r in counts.collect()}

    def record(table: str, results: dict[str, int]) -> None:
        for name, failures in results.items():
            status[name] = "pass" if failures == 0 else "fail"
            if failures:
                failed.add(table)

    for table, results in in_parallel({s: (lambda s=s: test_model(s)) for s in serving}).items():
        record(table, results)

    def build_and_test(name: str) -> dict[str, int]:
        kind, _parents, key = MODELS[name]
        built[name] = materialize(spark, _build(name, built), name, kind, key, buckets,
                                  location=f"{root}/{name}" if kind == "table" else None)
        return test_model(name)

    for level in LEVELS:
        runnable = []
        for name in level:
            if any(p in failed or p in skipped for p in MODELS[name][1]):
                skipped.add(name)
                for t in tests:
                    if t.table == name:
                        status[t.name] = "skipped"
            else:
                runnable.append(name)
        for name, results in in_parallel({n: (lambda n=n: build_and_test(n)) for n in runnable}).items():
            record(name, results)

    rows = [(t.name, "test", status[t.name]) for t in tests]
    if "fail" in status.values() or "skipped" in status.values():
        rows += [(f"{c.table}: {c.name}", "check", "skipped") for c in quality.SCAN_CHECKS]
        return spark.createDataFrame(rows, "name string, kind string, status string")
    tests_df = spark.createDataFrame(rows, "name string, kind string, status string")
    scan = quality.scan(serving, now).select(
        F.concat(F.col("table_name"), F.lit(": "), F.col("check_name")).alias("name"),
        F.lit("check").alias("kind"), F.col("outcome").alias("status"))
    return tests_df.unionByName(scan)


def mart_refresh(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    t = open_tables(spark, folder)
    return refresh_marts(spark, common.serving_tables(t), now)


def refresh_passed(report: DataFrame) -> bool:
    return report.where(F.col("status") != "pass").limit(1).count() == 0
