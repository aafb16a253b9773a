"""Arrow batches cut into slices of bounded size, and text cut into words.

Python steps of this package work on whole columns of a slice with Arrow and
numpy.  A slice holds a few megabytes, or one value where that is longer, so
memory follows the longest single text and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of the batches with about ``max_bytes`` of ``column`` each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(start, end - start)


def ragged(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column without nulls, and the offsets of its rows."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters and digits of each text; null texts have none."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    spaced = pc.utf8_trim(pc.replace_substring_regex(lower, r"[^\p{L}\p{M}\p{N}]+", " "), " ")
    parts = pc.split_pattern(spaced, " ")
    if not pc.any(pc.equal(spaced, "")).as_py():
        return parts
    flat, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(kept[offsets - offsets[0]], pa.int32()), flat.filter(filled))
