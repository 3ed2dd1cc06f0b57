"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by the integer column ``key`` so that none ends inside a run of one key."""
    kept = None
    for b in batches:
        if not b.num_rows:
            continue
        t = pa.Table.from_batches([b])
        t = pa.concat_tables([kept, t]).combine_chunks() if kept else t
        keys = t.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield t.slice(0, last)
        kept = t.slice(last)
    if kept:
        yield kept


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` have about ``size`` bytes together, or are one text."""
    for b in batches:
        if b.num_rows:
            part = np.cumsum(pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
            borders = np.r_[0, np.flatnonzero(np.diff(part)) + 1, b.num_rows].tolist()
            yield from (b.slice(i, j - i) for i, j in zip(borders, borders[1:]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the borders between them; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[borders[0]:borders[-1]], borders - borders[0]


def text_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The texts whose bytes lie between ``borders``."""
    return pa.Array.from_buffers(pa.string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])
