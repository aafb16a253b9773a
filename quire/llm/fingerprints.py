"""64-bit fingerprints of words and of runs of consecutive words, for whole columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> HALF)) * SPREAD
    return x ^ (x >> HALF)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * FACTOR + second)


def ascii_words(texts: pa.Array) -> pa.ListArray:
    """Words between runs of ASCII white space (blank, tab to carriage return), unchanged; a null has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(kept[offsets - offsets[0]], pa.int32()), flat.filter(filled))


def hashed(words: pa.StringArray, seeds: tuple[int, ...]) -> list[np.ndarray]:
    """One independent hash per seed of every string, read in blocks of eight bytes."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    raw = words.buffers()[2] or b""
    # Zeros at the end let the last block be read whole; offsets are those of the original buffer.
    data = np.concatenate([np.frombuffer(raw, np.uint8)[: offsets[-1]], np.zeros(8, np.uint8)])
    block_at = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    found = [mixed(lengths.astype(np.uint64) + np.uint64(seed)) for seed in seeds]
    some, done = np.arange(len(starts)), 0
    while len(some):
        left = np.minimum(lengths[some] - done, 8).astype(np.uint64)
        unused = (np.uint64(8) - left) * np.uint64(8)
        block = np.where(left > 0, block_at[starts[some] + done] << np.minimum(unused, np.uint64(63)), np.uint64(0))
        for seed, h in zip(seeds, found, strict=True):
            h[some] = joined(h[some] + np.uint64(seed), block)
        done += 8
        some = some[lengths[some] > done]
    return found


def word_hashes(words: pa.ListArray, seeds: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all words one after the other; each distinct word is hashed once."""
    coded = words.flatten().dictionary_encode()
    rows = coded.indices.to_numpy()
    return [h[rows] for h in hashed(coded.dictionary, seeds)]


def grams(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive elements, built from runs of doubling length."""
    n = max(len(h) - size + 1, 0)
    found, done, step = None, 0, 1
    while True:
        if size & step:
            part = h[done : done + n]
            found = part if found is None else joined(found, part)
            done += step
        if 2 * step > size or not n:
            return h[:0] if found is None else found
        h = joined(h[:-step], h[step:])
        step *= 2


def smallest(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` consecutive elements."""
    if len(x) < size:
        return x[:0]
    step = 1
    while 2 * step <= size:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - (size - step)], x[size - step :])
