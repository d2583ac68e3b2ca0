"""Arrow batches inside tasks: bounded slices and flat views of text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], text_col: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose text takes about ``max_bytes`` at most.

    One row is never cut, so a longer text comes alone.  This bounds the memory of
    a task whatever the number of rows in an Arrow batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the ``n + 1`` offsets between them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return text, at - at[0]


def texts(column: pa.Array) -> list[str]:
    """The column's texts, with an empty one for null."""
    return pc.fill_null(column, "").to_pylist()
