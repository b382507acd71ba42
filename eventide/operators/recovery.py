"""Events that ingest drops although they honour the contract.

The contract allows any RFC 3339 time, such as one with a numeric offset, while
ingest reads only UTC times that end in "Z".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions import times
from eventide.operators import contract, events
from eventide.schemas import EVENT_TOPICS
from eventide.session import stage
from eventide.sources.topics import select_topics


def dropped_events(records: DataFrame, serving: DataFrame, pattern: str = EVENT_TOPICS) -> DataFrame:
    """Serving rows for the valid events among ``records`` whose ids ``serving``
    lacks, one per id: the last write.

    Records whose time ingest can read are left out before anything else is
    parsed. What remains is small, so ids are compared with it, not shuffled.
    """
    written = times.parse_utc_millis(F.get_json_object("value", "$.occurred_at"))
    unread = select_topics(records, pattern).where(written.isNull())
    valid = contract.validate_events(unread, pattern).where("valid").select(*records.columns)
    decoded = events.decode_events(valid, pattern, read_time=times.parse_rfc3339_millis)
    found = stage(records.sparkSession, events.upsert_events(events.to_serving(decoded)), "dropped-events")
    known = serving.select("event_id").join(found.select("event_id"), "event_id", "left_semi")
    return found.join(known, "event_id", "left_anti").select(*found.columns)
