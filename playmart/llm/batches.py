"""Cutting Arrow batches of texts to a size that a task can work on at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 1 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text and ``max_rows``; a longer text comes alone."""
    for batch in batches:
        end = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = end[start - 1] if start else 0
            stop = min(start + max_rows, max(start + 1, int(np.searchsorted(end, before + max_bytes, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop
