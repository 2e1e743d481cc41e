"""Word arrays of text columns, for operators that work on Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_memory() -> None:
    """Give freed memory back to the system.  Arrow and the C library would keep it, also
    while a worker is idle, and several Python workers share an executor with the JVM."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_ranges(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``max_bytes`` of text at most; a single longer
    text is a range of its own, whole.  Freed memory is returned before and after."""
    return_memory()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        used = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, used + max_bytes, side="right")))
        yield start, end
        start = end
    return_memory()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices by ``text_ranges`` of one of their columns."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        for start, end in text_ranges(texts, max_bytes):
            yield batch.slice(start, end - start)


def words_per_text(texts: pa.Array) -> pa.ListArray:
    """Words of each text, lower-cased in A-Z only; a word is a run of anything but
    ASCII white space.  Null and blank texts give one empty word."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    return pc.ascii_split_whitespace(plain)


def buffer_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, end to end, and the ``n + 1`` offsets into them."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]
