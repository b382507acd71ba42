"""Strict reading of JSON objects.

Spark's reader takes the first value of a text and ignores what follows it.
Reading the text as the only element of an array makes anything after the
object an error, unless it begins by closing that array.
"""

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

_OPENS_OBJECT = r"^[ \t\r\n]*\{"
_MAY_CLOSE_ARRAY = r"\}[ \t\r\n]*\]"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def may_end_early(text: Column) -> Column:
    """Whether ``text``, read as the element of an array, may close that array."""
    return text.rlike(_MAY_CLOSE_ARRAY)


def _followed_by_nothing(text: Column) -> Column:
    """Whether an object can be read up to a last key made from the whole text,
    which the text itself therefore cannot hold."""
    end = F.xxhash64(text).cast("string")
    around = F.concat(F.lit('{"":'), text, F.lit(',"'), end, F.lit('":null}'))
    return F.coalesce(F.json_object_keys(around) == F.array(F.lit(""), end), F.lit(False))


def json_object_as(text: Column, schema: DataType) -> Column:
    """``text`` parsed as one JSON object of ``schema``; null for anything else,
    such as single quotes, a list, or an object followed by other text."""
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), _STRICT)
    # the one-element array binds the parsed value, so it is parsed once
    only = F.transform(F.array(elements), lambda e: F.when(F.size(e) == 1, e[0]))
    whole = ~may_end_early(text) | _followed_by_nothing(text)
    return F.when(text.rlike(_OPENS_OBJECT) & whole, only[0])


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object."""
    return F.coalesce(json_object_as(text, StringType()).isNotNull(), F.lit(False))


def last_value_per_key(m: Column) -> Column:
    """A map read from JSON that repeats a key, with the last value of each."""
    entries = F.map_entries(m)
    last = F.filter(F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"),
                                                               i.alias("i"))),
                    lambda e: ~F.exists(F.slice(entries, e["i"] + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    unique = F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))
    return F.when(F.size(F.array_distinct(F.map_keys(m))) < F.size(m), unique).otherwise(m)
