"""Session settings and the shared working folder.

All time arithmetic in eventide treats wall clocks as UTC, so every job pins
``spark.sql.session.timeZone`` to UTC before it builds a plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make wall-clock casts, truncation and formatting use UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints and tables written by the jobs live below it, so
    they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/eventide/{name}-{uuid.uuid4().hex}"


def stage(spark: SparkSession, df, name: str):
    """Write an intermediate table once to the shared folder and read it back,
    so several consumers scan it instead of recomputing its lineage (and a
    lost executor costs a re-read, not a recomputation)."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def in_parallel(tasks: dict, workers: int = 4) -> dict:
    """Run independent driver-side steps (each submitting its own Spark jobs)
    concurrently; returns their results by name. Spark schedules jobs from
    several threads side by side, as a model build tool does with threads."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
