"""Append-only store of quality scan outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions import times


def scan_records(results: DataFrame, scan_id: str, scanned_at) -> DataFrame:
    """Scan outcomes in the results table's shape."""
    return results.select(
        F.lit(scan_id).alias("scan_id"),
        times.ntz_literal(scanned_at).alias("scanned_at"),
        F.concat(F.col("table_name"), F.lit(": "), F.col("check_name")).alias("check_name"),
        "outcome", F.col("observed_value").cast("double").alias("observed_value"),
        F.format_string("%s on %s observed %s", "outcome", "table_name",
                        F.col("observed_value").cast("string")).alias("details"))


def record_scan(spark: SparkSession, results: DataFrame, scan_id: str, scanned_at,
                path: str) -> DataFrame:
    """Append one scan's rows; returns the rows of that scan read back."""
    rows = scan_records(results, scan_id, scanned_at)
    rows.write.mode("append").partitionBy("scan_id").parquet(path)
    # ids are text, also where the folder names look like numbers or dates
    return (spark.read.schema(rows.schema).parquet(path).where(F.col("scan_id") == scan_id)
            .select("scan_id", "scanned_at", "check_name", "outcome", "observed_value", "details"))
