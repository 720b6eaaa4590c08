"""Packed columns come back as they were."""

import numpy as np

from changelake.llm import packing


def test_packed_columns():
    columns = [np.array([0, 1, 255]), np.array([1 << 40, 3]), np.empty(0, np.int64)]
    assert [c.tolist() for c in packing.unpack(packing.pack(*columns))] == [c.tolist() for c in columns]
