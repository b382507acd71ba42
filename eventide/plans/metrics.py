"""Monitoring jobs over the samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import metrics
from eventide.plans.common import DEFAULT_AT, open_tables


def healthy_targets(spark: SparkSession, folder: str, at=DEFAULT_AT,
                    lookback_seconds: int = 300) -> DataFrame:
    return metrics.healthy_targets(open_tables(spark, folder).metric_samples, at, lookback_seconds)


def target_availability(spark: SparkSession, folder: str, step_seconds: int = 3600) -> DataFrame:
    return metrics.target_availability(open_tables(spark, folder).metric_samples, step_seconds)


def topic_record_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.counter_rate(open_tables(spark, folder).metric_samples)


def target_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.target_uptime_daily(open_tables(spark, folder).metric_samples)


def target_outages(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.target_outages(open_tables(spark, folder).metric_samples)
