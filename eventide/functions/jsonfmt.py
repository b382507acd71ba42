"""Exact JSON text, written with Spark expressions.

Strings are escaped as a strict ASCII JSON writer does: quote, backslash and
the short control escapes; other control characters, DEL and everything
outside ASCII become ``\\uXXXX`` with lower-case hex, one escape per UTF-16
code unit, so characters above U+FFFF become surrogate pairs. Objects are
compact and their keys sorted.

Spark's own JSON writer does the bulk of the escaping; only its upper-case
control escapes, the raw DEL and raw non-ASCII characters are rewritten,
and the per-character work touches non-ASCII characters alone.
"""

from pyspark.sql import Column, functions as F

_NON_ASCII = r"[^\x00-\x7F]"
# Control characters whose \u escape has hex letters, as Spark writes them.
_UPPER_CONTROL = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def _lower_control_escapes(j: Column) -> Column:
    out = j
    for code in _UPPER_CONTROL:
        # an escape only when preceded by an even run of backslashes
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower())
    return F.when(j.contains("\\u00"), out).otherwise(j)


def _escape_non_ascii(j: Column) -> Column:
    parts = F.split(j, _NON_ASCII, -1)
    chars = F.regexp_extract_all(j, F.lit(f"({_NON_ASCII})"), 1)
    escapes = F.transform(chars, lambda ch: F.regexp_replace(
        F.lower(F.hex(F.encode(ch, "UTF-16BE"))), "(.{4})", "\\\\u$1"))
    joined = F.array_join(F.zip_with(parts, escapes, lambda p, e: F.concat(
        F.coalesce(p, F.lit("")), F.coalesce(e, F.lit("")))), "")
    return F.when(j.rlike(_NON_ASCII), joined).otherwise(j)


def ascii_json(j: Column) -> Column:
    """Spark-written JSON text -> the same JSON with strict ASCII escapes."""
    return _escape_non_ascii(F.replace(_lower_control_escapes(j), F.lit("\x7f"), F.lit("\\u007f")))


def json_string(c: Column) -> Column:
    """A string column as a JSON string literal, or the text null."""
    wrapped = F.to_json(F.struct(c.alias("v")))
    literal = F.substr(wrapped, F.lit(6), F.length(wrapped) - 6)
    return F.when(c.isNull(), F.lit("null")).otherwise(ascii_json(literal))


def json_string_map(m: Column) -> Column:
    """map<string,string> as a compact JSON object with ascending keys; null
    stays null."""
    return ascii_json(F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m)))))


def json_number(c: Column) -> Column:
    """A numeric column as JSON text, or the text null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """Compact JSON object from (name, already-encoded value) pairs, in order."""
    parts = []
    for i, (name, value) in enumerate(fields):
        parts.append(F.lit(("," if i else "{") + f'"{name}":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)
