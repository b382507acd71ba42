"""How full the planned sequences are."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import packing


@pytest.mark.parametrize("lengths", [[9], [9, 17], [1, 9, 25, 33], list(range(1, 60))])
def test_short_pieces_fill_their_sequences(lengths):
    counts = np.full(len(lengths), 10_000)
    plan = packing.plan_sequences(np.array(lengths), counts, 1024)
    fill = np.zeros((plan[:, 3] + plan[:, 2]).max(), np.int64)
    for length, _, pieces, sequence, _ in plan:
        fill[sequence:sequence + pieces] += length
    assert fill.sum() == counts @ lengths and fill.max() <= 1024
    assert len(fill) <= 1.01 * fill.sum() / 1024 + 1
