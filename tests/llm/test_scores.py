"""Held-out accuracy of the learned scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.llm import queries


@pytest.mark.parametrize("job, label, least", [(queries.quality_scores, "quality", 0.95),
                                               (queries.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf, job, label, least):
    labels = spark.read.parquet(f"{sf}/labels.parquet").where(F.col(label).isNotNull())
    rows = job(spark, sf)
    assert rows.where("score is null or score < 0 or score > 1").count() == 0
    right = rows.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least
