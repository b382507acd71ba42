"""User activity grouped into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions import times
from eventide.operators.sequences import carried, in_slices
from eventide.session import stage

ACTIVITY = "user.activity"
GAP_SECONDS = 30 * 60


def user_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session of each user, from one row per event
    (``events.last_writes``).

    An event that occurs less than ``gap_seconds`` after the user's last one goes
    on with its session; any other begins a new one. ``actions`` has the action of
    each event in order, null where there is none. Events without a user are left
    out. A very active user's events are spread over several tasks.
    """
    payload, order = F.col("payload"), ["occurred_at", "event_id"]
    activity = events.where((F.col("event_type") == ACTIVITY) & payload["user_id"].isNotNull()).select(
        payload["user_id"].alias("user_id"), *order, payload["action"].alias("action"))
    rows = carried(in_slices(activity, ["user_id"], order), ["user_id"], order, last={"previous": F.col("occurred_at")})
    pause = F.unix_micros("occurred_at") - F.unix_micros("previous")
    begins = F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1)
    marked = stage(events.sparkSession, rows.withColumn("begins", begins).drop("previous"), "session-starts")
    counted = carried(marked, ["user_id"], order, total={"earlier": F.col("begins")})
    steps = F.array_sort(F.collect_list(F.struct(*order, "action")))
    return (counted.groupBy("user_id", (F.col("earlier") + F.col("begins")).alias("session"))
            .agg(F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"),
                 F.count("*").alias("events"), steps.alias("steps"))
            .select("user_id", times.wall_clock(F.col("first")).alias("session_start"),
                    times.wall_clock(F.col("last")).alias("session_end"), "events",
                    F.transform("steps", lambda s: s["action"]).alias("actions")))
