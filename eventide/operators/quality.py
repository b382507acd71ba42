"""Quality checks (one metric each) and data tests (failing rows).

Checks on one table are fused into a single aggregate; each duplicate check
adds one grouped aggregate on its column. Every result is a small DataFrame,
so a scan is one Spark job per table rather than a query per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions import times
from eventide.schemas import CUSTOMER_STATUSES, ORDER_STATUSES, PRODUCERS

FRESHNESS_LIMIT_SECONDS = 15 * 60


@dataclass(frozen=True)
class Check:
    """One rule: ``kind`` is row_count, missing, duplicates, valid_values,
    valid_min or freshness."""
    table: str
    kind: str
    column: str | None = None
    values: tuple = field(default=())
    minimum: float | None = None

    @property
    def name(self) -> str:
        if self.kind == "row_count":
            return "row_count > 0"
        if self.kind == "missing":
            return f"missing_count({self.column}) = 0"
        if self.kind == "duplicates":
            return f"duplicate_count({self.column}) = 0"
        if self.kind in ("valid_values", "valid_min"):
            return f"invalid_count({self.column}) = 0"
        if self.kind == "freshness":
            return f"freshness({self.column}) < 15m"
        raise ValueError(self.kind)


# The rule file: sixteen checks over the three serving tables.
SCAN_CHECKS = [
    Check("events_realtime", "row_count"),
    Check("events_realtime", "missing", "event_id"),
    Check("events_realtime", "duplicates", "event_id"),
    Check("events_realtime", "missing", "occurred_at"),
    Check("events_realtime", "freshness", "occurred_at"),
    Check("events_realtime", "valid_values", "producer", tuple(PRODUCERS)),
    Check("orders_current", "row_count"),
    Check("orders_current", "missing", "id"),
    Check("orders_current", "duplicates", "id"),
    Check("orders_current", "valid_min", "amount", minimum=0),
    Check("orders_current", "valid_values", "status", tuple(ORDER_STATUSES)),
    Check("customers_current", "row_count"),
    Check("customers_current", "missing", "id"),
    Check("customers_current", "duplicates", "id"),
    Check("customers_current", "duplicates", "email"),
    Check("customers_current", "valid_values", "status", tuple(CUSTOMER_STATUSES)),
]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def missing_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(_count_if(F.col(col).isNull()).alias("missing_count"))


def duplicate_count(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values occurring in more than one row."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .agg(_count_if(F.col("count") > 1).alias("duplicate_count")))


def invalid_count(df: DataFrame, col: str, values=None, minimum=None) -> DataFrame:
    """Non-null values outside a list, or below an inclusive minimum."""
    return df.agg(_invalid_metric(col, values, minimum).alias("invalid_count"))


def _invalid_metric(col: str, values=None, minimum=None) -> Column:
    c = F.col(col)
    if values is not None:
        return _count_if(c.isNotNull() & ~c.isin(list(values)))
    return _count_if(c < F.lit(minimum))


def freshness(df: DataFrame, col: str, now: datetime | str) -> DataFrame:
    """Newest value, its age at ``now`` in seconds and whether it is under
    fifteen minutes; an empty table fails."""
    newest = F.max(F.col(col).cast("timestamp_ntz"))
    now_ntz = times.ntz_literal(now)
    return (df.agg(newest.alias("newest"))
            .withColumn("age_seconds", times.seconds_between(F.col("newest"), now_ntz))
            .withColumn("passed", F.coalesce(F.col("age_seconds") < FRESHNESS_LIMIT_SECONDS,
                                             F.lit(False))))


def freshness_by(df: DataFrame, col: str, by: str, now: datetime | str) -> DataFrame:
    """Freshness per value of ``by`` (null is a group of its own): a stalled
    producer shows here even while others keep the table fresh."""
    now_ntz = times.ntz_literal(now)
    return (df.groupBy(by).agg(F.max(F.col(col).cast("timestamp_ntz")).alias("newest"))
            .withColumn("age_seconds", times.seconds_between(F.col("newest"), now_ntz))
            .withColumn("passed", F.coalesce(F.col("age_seconds") < FRESHNESS_LIMIT_SECONDS,
                                             F.lit(False))))


def _table_metrics(df: DataFrame, checks: list[Check], now) -> DataFrame:
    """All non-duplicate checks of one table in one aggregate pass, returned
    as (check_name, observed_value) rows."""
    aggs, names = [], []
    for chk in checks:
        if chk.kind == "row_count":
            aggs.append(F.count(F.lit(1)).cast("double"))
        elif chk.kind == "missing":
            aggs.append(_count_if(F.col(chk.column).isNull()).cast("double"))
        elif chk.kind == "valid_values":
            aggs.append(_invalid_metric(chk.column, values=chk.values).cast("double"))
        elif chk.kind == "valid_min":
            aggs.append(_invalid_metric(chk.column, minimum=chk.minimum).cast("double"))
        elif chk.kind == "freshness":
            newest = F.max(F.col(chk.column).cast("timestamp_ntz"))
            aggs.append(times.seconds_between(newest, times.ntz_literal(now)))
        else:
            continue
        names.append(chk.name)
    if not aggs:
        return None
    row = df.agg(*[a.alias(f"m{i}") for i, a in enumerate(aggs)])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"m{i}").alias("observed_value"))
                      for i, n in enumerate(names)])
    return row.select(F.inline(pairs))


def _passes(kind: str) -> Column:
    v = F.col("observed_value")
    if kind == "row_count":
        return v > 0
    if kind == "freshness":
        return F.coalesce(v < FRESHNESS_LIMIT_SECONDS, F.lit(False))
    return v == 0


def scan(tables: dict[str, DataFrame], now, checks: list[Check] = SCAN_CHECKS) -> DataFrame:
    """Every check's ``(table_name, check_name, observed_value, outcome)``."""
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        mine = [c for c in checks if c.table == table]
        metrics = _table_metrics(tables[table], mine, now)
        if metrics is not None:
            parts.append(metrics.withColumn("table_name", F.lit(table)))
        for chk in mine:
            if chk.kind == "duplicates":
                parts.append(duplicate_count(tables[table], chk.column).select(
                    F.lit(table).alias("table_name"), F.lit(chk.name).alias("check_name"),
                    F.col("duplicate_count").cast("double").alias("observed_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    outcome = None
    for chk in checks:
        cond = (F.col("table_name") == chk.table) & (F.col("check_name") == chk.name)
        verdict = F.when(_passes(chk.kind), "pass").otherwise("fail")
        outcome = F.when(cond, verdict) if outcome is None else outcome.when(cond, verdict)
    return out.select("table_name", "check_name", "observed_value", outcome.alias("outcome"))


def scan_failed(results: DataFrame) -> bool:
    """True when any check of a scan failed."""
    return results.where(F.col("outcome") != "pass").limit(1).count() > 0


# ---- data tests ---------------------------------------------------------------

@dataclass(frozen=True)
class DataTest:
    kind: str  # not_null, unique or accepted_values
    table: str
    column: str
    values: tuple = field(default=())

    @property
    def name(self) -> str:
        return f"{self.kind}({self.table}.{self.column})"


NOT_NULL_TESTS = [DataTest("not_null", t, c) for t, c in [
    ("events_realtime", "event_id"), ("events_realtime", "occurred_at"),
    ("orders_current", "id"), ("customers_current", "id"),
    ("stg_events", "event_id"), ("stg_events", "producer_latency_ms"),
    ("fct_event_hourly", "event_hour"), ("fct_event_hourly", "event_count"),
    ("dim_customer_orders", "customer_id"), ("dim_customer_orders", "email")]]
UNIQUE_TESTS = [DataTest("unique", t, c) for t, c in [
    ("events_realtime", "event_id"), ("orders_current", "id"), ("customers_current", "id"),
    ("stg_events", "event_id"), ("dim_customer_orders", "customer_id"),
    ("dim_customer_orders", "email")]]
ACCEPTED_TESTS = [DataTest("accepted_values", "stg_events", "producer", tuple(PRODUCERS))]
DATA_TESTS = NOT_NULL_TESTS + UNIQUE_TESTS + ACCEPTED_TESTS


def not_null_failures(tables: dict[str, DataFrame], tests=NOT_NULL_TESTS) -> DataFrame:
    """Per tested column: rows where it is null, and whether that is zero."""
    parts = []
    for table in dict.fromkeys(t.table for t in tests):
        mine = [t for t in tests if t.table == table]
        row = tables[table].agg(*[_count_if(F.col(t.column).isNull()).alias(f"f{i}")
                                  for i, t in enumerate(mine)])
        pairs = F.array(*[F.struct(F.lit(t.column).alias("column_name"),
                                   F.col(f"f{i}").alias("failures")) for i, t in enumerate(mine)])
        parts.append(row.select(F.inline(pairs)).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def unique_failures(tables: dict[str, DataFrame], tests=UNIQUE_TESTS) -> DataFrame:
    """Every repeated non-null value of each tested column with its count."""
    out = None
    for t in tests:
        part = (tables[t.table].where(F.col(t.column).isNotNull())
                .groupBy(F.col(t.column).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"),
                        "value", "occurrences"))
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values_failures(df: DataFrame, column: str, values) -> DataFrame:
    """Each distinct non-null value outside the list with its count."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def test_failures(df: DataFrame, test: DataTest) -> DataFrame:
    """One row ``failures`` for a single test (rows failing it)."""
    c = F.col(test.column)
    if test.kind == "not_null":
        return df.agg(_count_if(c.isNull()).alias("failures"))
    if test.kind == "unique":
        return (df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("failures")))
    return (df.where(c.isNotNull() & ~c.isin(list(test.values)))
            .agg(F.count(F.lit(1)).alias("failures")))
