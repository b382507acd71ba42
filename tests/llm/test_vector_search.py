"""Nearest vectors where rows repeat."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import vector_search


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    angles = np.arange(40) / 40
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    rows += [rows[1]] * 5 + [rows[2]] * 4 + [(3, [0.0, 1.0]), rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(i, i) for i in range(1, 6)]
    assert np.allclose([r.score for r in got], np.cos(angles[1:6]))
