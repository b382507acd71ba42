"""What earlier rows of a key leave behind, for keys of any length.

A window over a key puts all of its rows into one task. Here the rows of all
keys are put into one order, by key and then by ``order``, and cut into slices
of similar size. A window runs inside each slice, and a table with at most two
rows per slice carries values into the slices that go on with the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.session import stage

SLICE = "_slice"


def in_slices(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with the number of its slice, written once so that every use sees
    the same slices. Rows equal in keys and order share a slice."""
    by = [*keys, *order]
    return stage(df.sparkSession, df.repartitionByRange(*by).withColumn(SLICE, F.spark_partition_id()), "slices")


def carried(sliced: DataFrame, keys: list[str], order: list[str], last: dict[str, Column] | None = None,
            most: dict[str, Column] | None = None, total: dict[str, Column] | None = None) -> DataFrame:
    """Rows of ``in_slices``, or some of them, with values of the earlier rows of their key.

    Per name and expression, ``last`` gives the newest value that is not null,
    ``most`` the greatest one, and ``total`` the sum (0 without earlier rows).
    ``order`` should tell a key's rows apart; equal rows follow each other in
    any order. Null keys form one key.
    """
    last, most, total = last or {}, most or {}, total or {}
    position, key = F.struct(*order), F.struct(*keys)
    named = {**{n: (F.last(c, True), F.max_by(c, F.when(c.isNotNull(), position)), lambda x: F.last(x, True))
                for n, c in last.items()},
             **{n: (F.max(c), F.max(c), F.max) for n, c in most.items()},
             **{n: (F.sum(c), F.sum(c), F.sum) for n, c in total.items()}}

    # the first and the last key of a slice are the only ones that other slices may hold too
    ends = sliced.groupBy(SLICE).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    edges = (sliced.join(F.broadcast(ends), SLICE)
             .where(key.eqNullSafe(F.col("_low")) | key.eqNullSafe(F.col("_high")))
             .groupBy(SLICE, *keys).agg(*[whole.alias(n) for n, (_, whole, _) in named.items()]))
    slices_before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    brought = edges.select(F.col(SLICE).alias("_into"), *[F.col(k).alias(f"_for_{k}") for k in keys],
                           *[again(F.col(n)).over(slices_before).alias(f"_brought_{n}")
                             for n, (_, _, again) in named.items()])

    before = Window.partitionBy(SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select("*", *[inside.over(before).alias(f"_local_{n}") for n, (inside, _, _) in named.items()])
    same = F.col(SLICE) == F.col("_into")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_for_{k}"))

    def both(name: str) -> Column:
        here, there = F.col(f"_local_{name}"), F.col(f"_brought_{name}")
        if name in last:
            return F.coalesce(here, there)
        if name in most:
            return F.greatest(here, there)
        return F.coalesce(here, F.lit(0)) + F.coalesce(there, F.lit(0))

    return local.join(F.broadcast(brought), same, "left").select(
        *[F.col(c) for c in sliced.columns], *[both(n).alias(n) for n in named])
