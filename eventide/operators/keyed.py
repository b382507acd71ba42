"""Keyed replace: the last write of each key wins as a whole row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Planned as a hash shuffle on the keys, a sort within partitions and a
    ``WindowGroupLimit`` that also trims each map-side partition before the
    shuffle, so repeated keys are cut early. Ties on the whole order tuple can
    only be exact copies of a record.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def parsed_once(parsed: Column, *carry: str) -> Column:
    """Generator yielding one row per input with the parsed struct as ``e``
    and the carried columns.

    Filters on fields of ``e`` cannot be pushed below a generator, so the
    parse (JSON decoding, the costliest step of ingest) runs exactly once per
    record instead of once in the pushed-down filter and again in the
    projection.
    """
    return F.inline(F.array(F.struct(parsed.alias("e"), *[F.col(c) for c in carry])))
