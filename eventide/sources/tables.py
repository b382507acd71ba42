"""Named Parquet tables in a folder, read with their stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; filters and projections applied later are
    pushed into the scan by the optimizer."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan narrower than the cluster over all cores.

    A large table arrives in many file splits and is left alone; a table
    stored as a single row group would otherwise be parsed by one task.
    Filters and column pruning still reach the scan below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
