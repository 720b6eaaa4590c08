"""Columns of whole numbers as compressed bytes, for data that tasks hand to one another."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Columns of non-negative integers, compressed; bytes of equal weight stand together."""
    parts = []
    for x in columns:
        width = next(w for w in (1, 2, 4, 8) if not len(x) or int(x.max()) < 1 << 8 * w)
        planes = x.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        parts += [np.array([len(x), width], "<i8").tobytes(), planes.tobytes()]
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The columns that were packed, as signed 64-bit integers."""
    data, at, columns = zstandard.decompress(packed), 0, []
    while at < len(data):
        n, width = np.frombuffer(data, "<i8", 2, at)
        planes = np.frombuffer(data, np.uint8, n * width, at + 16).reshape(width, n)
        columns.append(np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64))
        at += 16 + int(n * width)
    return columns
