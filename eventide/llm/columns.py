"""Adding computed columns to a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

ROWS_AT_ONCE = 256


def add_columns(df: DataFrame, inputs: Sequence[str], fields: Sequence[StructField],
                prepare: Callable[[], Callable[..., list[pa.Array]]],
                keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields``, computed from the columns ``inputs``.

    ``prepare`` runs once per task and returns the function that turns lists
    of input values into one Arrow array per field. ``keep`` names the input
    columns to carry along (default: all). A computed column replaces an input
    column of the same name. At most ``ROWS_AT_ONCE`` rows become Python
    objects together, so long texts do not add up in memory.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    wanted = list(dict.fromkeys([*kept, *inputs]))
    narrow = df.select(*[f"`{c}`" for c in wanted])
    schema = StructType([narrow.schema[c] for c in kept] + list(fields))
    at = {c: i for i, c in enumerate(wanted)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        names = [*kept, *(f.name for f in fields)]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(*(part.column(at[c]).to_pylist() for c in inputs))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(at[c]) for c in kept), *made], names=names)

    return narrow.mapInArrow(run, schema)


def ragged(values, lengths, kind: pa.DataType) -> pa.Array:
    """A list array from all values in one array and the length of each row."""
    import numpy as np
    ends = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
