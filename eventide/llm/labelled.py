"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows_per_class`` documents of
    each class, picked by a hash of their key. Rows whose label is neither are
    left out. The picked keys are few enough to be sent to every task."""
    ranked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        key, F.col(label).cast("int").alias("label")).dropDuplicates([key])
    picked = None
    for value in (0, 1):
        some = ranked.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(rows_per_class)
        picked = some if picked is None else picked.union(some)
    return (docs.select(key, text).join(F.broadcast(picked), key)
            .select(F.col(text).alias("text"), "label").limit(4 * rows_per_class))
