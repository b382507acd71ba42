"""Time parsing, formatting and truncation. Jobs pin the session to UTC
(``eventide.session.pin_utc``) so wall clocks below are UTC wall clocks."""

from pyspark.sql import Column, functions as F

# Strict ISO-8601 UTC instant: date, 'T', time, optional fraction, final 'Z'.
ISO_UTC_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:[.](\d+))?Z\z"

# RFC 3339 date-time, case-insensitive, with 'Z' or a numeric offset.
RFC3339_DATE_TIME = (r"(?i)^(\d{4}-\d{2}-\d{2})T([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)"
                     r"([.]\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z")

MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ISO_MILLIS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_utc_millis(text: Column) -> Column:
    """ISO text ending in 'Z' -> instant truncated to milliseconds; any other
    form, an impossible date included, gives null. One regex test, then
    fixed-position cuts."""
    frac = F.substring(F.substr(text, F.lit(21), F.length(text) - 21), 1, 3)
    millis = F.when(F.length(text) > 20, F.rpad(frac, 3, "0")).otherwise(F.lit("000"))
    canonical = F.concat(F.substring(text, 1, 19), F.lit("."), millis, F.lit("Z"))
    return F.when(text.rlike(ISO_UTC_INSTANT),
                  F.try_to_timestamp(canonical, F.lit(MILLIS_PATTERN)))


def is_rfc3339(text: Column) -> Column:
    """True when the text is an RFC 3339 date-time with a real calendar date."""
    day = F.regexp_extract(text, RFC3339_DATE_TIME, 1)
    return text.rlike(RFC3339_DATE_TIME) & F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).isNotNull()


def parse_rfc3339_millis(text: Column) -> Column:
    """Text for which ``is_rfc3339`` holds -> instant truncated to milliseconds.
    Second 60 is second 0 of the next minute; other text gives null."""
    def part(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1)

    minute = F.unix_millis(F.try_to_timestamp(F.concat(F.upper(F.substring(text, 1, 16)), F.lit("Z")),
                                              F.lit("yyyy-MM-dd'T'HH:mmX")))
    second = F.substring(text, 18, 2).cast("bigint") * 1000
    fraction = F.rpad(F.substring(part(r"[.](\d+)"), 1, 3), 3, "0").cast("bigint")
    ahead = part(r"([+-])\d{2}:\d{2}\z")
    offset = (part(r"[+-](\d{2}):\d{2}\z").try_cast("bigint") * 60 + part(r"[+-]\d{2}:(\d{2})\z").try_cast("bigint")) * 60_000
    east = F.when(ahead == "+", offset).when(ahead == "-", -offset).otherwise(0)
    return F.when(text.rlike(RFC3339_DATE_TIME), F.timestamp_millis(minute + second + fraction - east))


def format_utc_millis(ts: Column) -> Column:
    """Instant -> 'YYYY-MM-DDTHH:MM:SS.mmmZ' in UTC."""
    return F.date_format(ts, ISO_MILLIS_Z)


def wall_clock(ts: Column) -> Column:
    """Instant -> its UTC wall clock as timestamp_ntz."""
    return ts.cast("timestamp_ntz")


def utc_date(ts: Column) -> Column:
    """Instant -> its UTC calendar date."""
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    """Truncate to the hour, keeping the input's type (instant or wall clock)."""
    return F.date_trunc("hour", ts)


def hour_of_wall_clock(ts: Column) -> Column:
    """Truncate a timestamp_ntz to the hour, staying timestamp_ntz."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MILLISECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end, fractions kept."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 1e6


def ntz_literal(value) -> Column:
    """A UTC instant given as datetime or ISO text -> timestamp_ntz literal of
    its UTC wall clock."""
    from datetime import datetime, timezone
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    else:
        text = str(value).strip()
        for suffix in ("Z", "z", "+00:00"):
            if text.endswith(suffix):
                text = text[: -len(suffix)]
        text = text.replace("T", " ")
    return F.lit(text).cast("timestamp_ntz")


def instant_literal(value) -> Column:
    """A UTC instant given as datetime or ISO text -> timestamp literal."""
    return ntz_literal(value).cast("timestamp")
