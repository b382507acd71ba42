"""Monitoring queries over a table of samples ``(metric, labels, ts, value)``.

A series is a metric with its whole label map. Maps cannot be grouped, so a
series is keyed by its label entries sorted by key. NaN samples are ignored
and repeated rows at one series and time count once, the largest value
winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions import times
from eventide.operators.sequences import carried, in_slices

UP = "up"
OFFSET_COUNTER = "kafka_topic_partition_current_offset"


def series_samples(samples: DataFrame, metric: str | None = None) -> DataFrame:
    """Samples with a ``series`` key, NaNs dropped and repeats collapsed."""
    df = samples
    if metric is not None:
        df = df.where(F.col("metric") == metric)
    return (df.where(~F.isnan("value"))
            .withColumn("series", F.array_sort(F.map_entries("labels")))
            .groupBy("metric", "series", "ts")
            .agg(F.max("value").alias("value"), F.first("labels").alias("labels")))


def healthy_targets(samples: DataFrame, at, lookback_seconds: int = 300) -> DataFrame:
    """Sum of each ``up`` series' latest value in (at - lookback, at]."""
    at_ts = times.instant_literal(at)
    window = samples.where((F.col("metric") == UP)
                           & (F.col("ts") > at_ts - F.expr(f"INTERVAL {lookback_seconds} SECONDS"))
                           & (F.col("ts") <= at_ts))
    latest = (series_samples(window)
              .groupBy("series").agg(F.max_by("value", "ts").alias("value")))
    return latest.agg(F.sum("value").alias("healthy"),
                      F.count(F.lit(1)).alias("series_seen"))


def target_availability(samples: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Per ``up`` series and epoch-aligned step window: the latest value."""
    step = step_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / step) * step)
    return (series_samples(samples, UP)
            .withColumn("window_start", start)
            .groupBy("series", "window_start")
            .agg(F.max_by("value", "ts").alias("up"), F.first("labels").alias("labels"))
            .select(F.col("labels")["job"].alias("job"), F.col("labels")["instance"].alias("instance"),
                    "window_start", "up"))


def target_uptime_daily(samples: DataFrame) -> DataFrame:
    """Per target and UTC day: distinct sample times and the share up."""
    s = series_samples(samples, UP)
    return (s.groupBy(F.col("labels")["job"].alias("job"),
                      F.col("labels")["instance"].alias("instance"),
                      times.utc_date(F.col("ts")).alias("day"))
            .agg(F.count_distinct("ts").alias("samples"),
                 (F.count_if(F.col("value") == 1) / F.count(F.lit(1))).alias("up_ratio")))


def counter_rate(samples: DataFrame, metric: str = OFFSET_COUNTER, by: str = "topic",
                 range_seconds: int = 300, step_seconds: int = 60) -> DataFrame:
    """Per-second growth of a counter over trailing ranges, summed by a label.

    Evaluated at every epoch-aligned step instant t over (t - range, t]. Each
    sample is copied to the at most ``range / step`` instants whose range
    holds it, so every (series, t) group is bounded by the samples of one
    range and evaluated in parallel. Within a range, increase sums
    ``v - prev`` over consecutive samples, or ``v`` after a reset; the rate
    divides by the seconds between the first and last sample.
    """
    step = step_seconds * 1_000_000
    rng = range_seconds * 1_000_000
    us = F.unix_micros("ts")
    first_t = F.when(us % step == 0, us).otherwise(F.floor(us / step) * step + step)
    # the sample belongs to the instants t = first_t + i * step with t < ts + range
    n = F.ceil((us + rng - first_t) / step).cast("int")
    s = series_samples(samples, metric)
    spread = (s.select("series", F.col("labels")[by].alias("by_value"), "ts", "value",
                       first_t.alias("t0"), n.alias("n"))
              .where(F.col("n") > 0)
              .select("series", "by_value", "ts", "value",
                      F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"), "t0")
              .withColumn("t", F.col("t0") + F.col("i") * step))
    grouped = (spread.groupBy("series", "t")
               .agg(F.first("by_value").alias("by_value"),
                    F.array_sort(F.collect_list(F.struct("ts", "value"))).alias("pts"))
               .where(F.size("pts") >= 2))
    increase = F.aggregate(
        F.sequence(F.lit(1), F.size("pts") - 1), F.lit(0.0),
        lambda acc, i: acc + F.when(
            F.get("pts", i)["value"] >= F.get("pts", i - 1)["value"],
            F.get("pts", i)["value"] - F.get("pts", i - 1)["value"])
        .otherwise(F.get("pts", i)["value"]))
    span = times.seconds_between(F.col("pts")[0]["ts"], F.element_at("pts", -1)["ts"])
    rates = grouped.select("by_value", "t", (increase / span).alias("rate"))
    return (rates.groupBy(F.col("by_value").alias(by), F.timestamp_micros("t").alias("ts"))
            .agg(F.sum("rate").alias("records_per_second")))


def target_outages(samples: DataFrame) -> DataFrame:
    """One row per outage of a scrape target (``job``, ``instance``): its first
    failed scrape, the target's next good one (null if it is still down) and the
    number of failed scrapes. Missed scrapes change nothing."""
    target, label = ["job", "instance"], F.col("labels")
    scrapes = (samples.where((F.col("metric") == UP) & ~F.isnan("value"))
               .groupBy(label["job"].alias("job"), label["instance"].alias("instance"), "ts")
               .agg((F.max("value") != 1).alias("down")))
    rows = carried(in_slices(scrapes, target, ["ts"]), target, ["ts"], last={"was_down": F.col("down")})
    was_down = F.coalesce("was_down", F.lit(False))
    turns = rows.where(F.col("down") | was_down).select(
        *target, "ts", "down", "_slice", (F.col("down") & ~was_down).cast("int").alias("begins"))
    turns = carried(turns, target, ["ts"], total={"outages": F.col("begins")})
    # the good scrape after an outage belongs to it as its end
    return (turns.groupBy(*target, (F.col("outages") + F.col("begins")).alias("outage"))
            .agg(F.min(F.when(F.col("down"), F.col("ts"))).alias("started_at"),
                 F.min(F.when(~F.col("down"), F.col("ts"))).alias("ended_at"),
                 F.count_if("down").alias("failed_scrapes")).drop("outage"))
