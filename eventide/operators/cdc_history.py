"""What a change log says about the past: versions of a row with the period they
were valid, the state at the end of each day, and changes that contradict it.

The log starts with the snapshot of the source table and goes on with the
captured changes in log order. A change's time is its commit time in the source
database, or its arrival in the topic if the message names none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from eventide.functions.jsonparse import json_object_as
from eventide.operators.cdc import CHANGE_ORDER, OPS, CapturedTable
from eventide.operators.keyed import parsed_once
from eventide.operators.sequences import carried, in_slices
from eventide.schemas import change_envelope


def timed_changes(records: DataFrame, table: CapturedTable) -> DataFrame:
    """The changes that ``cdc.decode_changes`` reads, as ``op``, ``changed_at``,
    the images ``before`` and ``row`` (the declared columns; ``row`` is the one
    the change is about), their log position and the message's ``key`` and
    ``digest``."""
    source = T.StructType([T.StructField("ts_ms", T.LongType())])
    schema = T.StructType([*change_envelope(table.row).fields, T.StructField("source", source)])
    parsed = (records.where(F.col("topic") == table.topic)
              .withColumn("digest", F.unhex(F.sha2("value", 256)))
              .select(parsed_once(json_object_as(F.col("value"), schema), "key", "digest", "partition", "offset",
                                  "record_ts")))

    def image(name: str):
        made = F.struct(*table.image_columns(F.col(f"e.{name}")))
        return F.when(F.col(f"e.{name}").isNotNull(), made)

    row = F.when(F.col("e.op") == "d", image("before")).otherwise(image("after"))
    return (parsed.where(F.col("e.op").isin(OPS))
            .select(F.col("e.op").alias("op"),
                    F.coalesce(F.timestamp_millis("e.source.ts_ms"), "record_ts").alias("changed_at"),
                    image("before").alias("before"), row.alias("row"),
                    F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                    "key", "digest")
            .where(F.col("row").isNotNull()))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per message, however often it was delivered: the first delivery."""
    kept = [c for c in changes.columns if c not in ("key", "digest")]
    first = F.min_by(F.struct(*kept), F.struct(*CHANGE_ORDER))
    return changes.groupBy("key", "digest").agg(first.alias("c")).select("key", "digest", "c.*").select(*changes.columns)


def snapshot(source: DataFrame, table: CapturedTable, changed_at: str | None = None) -> DataFrame:
    """The source table as rows that come before every change of the log."""
    at = F.col(changed_at).cast("timestamp") if changed_at else F.lit(None).cast("timestamp")
    return source.select(F.lit("r").alias("op"), at.alias("changed_at"),
                         F.struct(*table.columns).alias("row"),
                         F.lit(None).cast("int").alias("kafka_partition"),
                         F.lit(-1).cast("bigint").alias("kafka_offset"))


def _log(source: DataFrame, changes: DataFrame, table: CapturedTable, changed_at: str | None = None) -> DataFrame:
    keys = [F.col(f"row.{k}").alias(k) for k in table.keys]
    return (snapshot(source, table, changed_at).unionByName(changes, allowMissingColumns=True)
            .select(*keys, "*"))


def row_versions(source: DataFrame, records: DataFrame, table: CapturedTable,
                 changed_at: str = "updated_at") -> DataFrame:
    """Every version of every row, with the period it was valid.

    A version begins with a change that inserts the row or alters a declared
    column, and ends with the next such change or a delete. ``valid_from`` of a
    snapshot row is its ``changed_at`` column. A version that is still valid has
    no ``valid_to``. Repeated deliveries begin no version.
    """
    changes = timed_changes(records, table).select("op", "changed_at", "row", *CHANGE_ORDER)
    log = in_slices(_log(source, changes, table, changed_at), table.keys, CHANGE_ORDER)
    # what the log had built before each change: no row after a delete
    state = F.struct(F.when(F.col("op") != "d", F.col("row")).alias("row"))
    log = carried(log, table.keys, CHANGE_ORDER, last={"_before": state})
    before, after = F.col("_before.row"), F.when(F.col("op") != "d", F.col("row"))
    turns = log.where(~before.eqNullSafe(after)).select(
        *[c for c in log.columns if c != "_before"], before.isNotNull().alias("_ends"),
        after.isNotNull().alias("_begins"))
    turns = carried(turns, table.keys, CHANGE_ORDER, total={"_count": F.col("_begins").cast("int")})
    # each change closes the version before it and opens the one after it
    no_time = F.lit(None).cast("timestamp")
    opened = F.struct((F.col("_count") + 1).alias("version"), F.col("row").alias("row"),
                      F.col("changed_at").alias("valid_from"), no_time.alias("valid_to"))
    closed = F.struct(F.col("_count").alias("version"), F.when(F.lit(False), F.col("row")).alias("row"),
                      no_time.alias("valid_from"), F.col("changed_at").alias("valid_to"))
    halves = F.filter(F.array(F.when(F.col("_begins"), opened), F.when(F.col("_ends"), closed)),
                      lambda half: half.isNotNull())
    rest = [c for c in table.columns if c not in table.keys]
    return (turns.select(*table.keys, F.inline(halves))
            .groupBy(*table.keys, "version")
            .agg(F.max("row").alias("row"), F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
            .select(*table.keys, F.col("version").cast("int").alias("version"),
                    *[F.col(f"row.{c}").alias(c) for c in rest],
                    "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def lost_changes(source: DataFrame, records: DataFrame, table: CapturedTable) -> DataFrame:
    """Changes that contradict what the log had built before them.

    ``unexpected_row``: an insert of a row that is there. ``missing_row``: an
    update or delete of one that is not. ``stale_image``: an update or delete
    whose before image differs from the row. A message counts once, at its first
    delivery, and takes effect whatever was found.
    """
    changes = distinct_changes(timed_changes(records, table)).select("op", "before", "row", *CHANGE_ORDER)
    log = in_slices(_log(source, changes, table), table.keys, CHANGE_ORDER)
    state = F.struct(F.when(F.col("op") != "d", F.col("row")).alias("row"))
    log = carried(log, table.keys, CHANGE_ORDER, last={"_before": state})
    expected, changing = F.col("_before.row"), F.col("op").isin("u", "d")
    finding = (F.when((F.col("op") == "c") & expected.isNotNull(), "unexpected_row")
               .when(changing & expected.isNull(), "missing_row")
               .when(changing & F.col("before").isNotNull() & ~F.col("before").eqNullSafe(expected), "stale_image"))
    return log.select(F.lit(table.name).alias("table_name"), *CHANGE_ORDER, *table.keys, "op",
                      finding.alias("finding")).where("finding is not null")


def daily_book(source: DataFrame, records: DataFrame, table: CapturedTable, by: str = "status",
               amount: str = "amount") -> DataFrame:
    """Rows and their summed ``amount`` per value of ``by`` at the end of every UTC
    day from the first change to the last, days without changes included.

    The state of a row at the end of a day is the last in log order among its
    snapshot and its changes up to then. Each state is in force on a run of days,
    so it adds to the first of them and is taken off after the last; summing
    those differences over the calendar gives every day.
    """
    changes = timed_changes(records, table).select("op", F.to_date("changed_at").alias("day"), "row", *CHANGE_ORDER)
    span = changes.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))  # one row
    state = F.struct(*CHANGE_ORDER, F.col("op"), F.col(f"row.{by}").alias(by), F.col(f"row.{amount}").alias(amount))
    log = _log(source, changes, table)
    # only the last state of a day is ever seen, which leaves a row per key and day
    states = (log.join(F.broadcast(span), F.lit(True)).where("first_day is not null")
              .groupBy(*table.keys, F.coalesce("day", "first_day").alias("day"))
              .agg(F.max(state).alias("s")))
    later = Window.partitionBy(*table.keys).orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    runs = (states.withColumn("until", F.min("day").over(later))
            .where("s.op <> 'd' and (until is null or day < until)"))
    value = F.col(f"s.{amount}")

    def step(day: str, sign: int):
        return F.struct(F.col(day).alias("day"), F.lit(sign).cast("bigint").alias("rows"),
                        (F.lit(sign) * F.coalesce(value, F.lit(0))).cast("decimal(22,2)").alias("amount"),
                        (F.lit(sign) * value.isNotNull().cast("bigint")).alias("amounts"))

    steps = (runs.select(F.col(f"s.{by}").alias(by), F.inline(F.array(step("day", 1), step("until", -1))))
             .where("day is not null").groupBy(by, "day")
             .agg(*[F.sum(c).alias(c) for c in ("rows", "amount", "amounts")]))
    in_order = Window.partitionBy(by).orderBy("day")
    levels = steps.select(by, "day", *[F.sum(c).over(in_order).alias(c) for c in ("rows", "amount", "amounts")],
                          F.lead("day").over(in_order).alias("next_day"))
    last = F.coalesce(F.date_sub("next_day", 1), "last_day")
    return (levels.where("rows > 0").join(F.broadcast(span), F.lit(True))
            .select(F.explode(F.sequence("day", last)).alias("day"), by, F.col("rows").alias("orders"),
                    F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(22,2)").alias("total_amount")))
