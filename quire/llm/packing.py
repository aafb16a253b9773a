"""Packing of tokenized documents into training sequences of nearly equal length.

Documents are tokenized once, where they lie, and cut into pieces there: full
sequences first, then the rest with a sixteenth of it apart, as small pieces
level out the windows.  From then on only piece lengths travel.  Full pieces
are sequences already.  The others are spread over cells of about ``WINDOWS``
sequences each, and within a cell multiway differencing deals them out: it joins partial partitions so that the fullest window of one meets the
emptiest of the other, until one partition is left.  When a window exceeds
the capacity, the cell gets one more window.
"""

from __future__ import annotations

import functools
import heapq
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.arrays import slices
from quire.llm.encoding import SLICE_BYTES, Encode, encode_texts
from quire.llm.stored import stored

TAIL = 16
WINDOWS = 128
END_OF_TEXT = 0
# The split pattern published with byte-level BPE vocabularies of this kind.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def byte_level_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut before every single space or line feed.

    Byte-level tokenizers start a new word at white space that follows
    something else, so a cut there changes no id.  Within longer runs of
    white space they do not, so a text with such a run stays in one piece.
    """
    texts = pc.fill_null(texts, "")
    border = next(c for c in map(chr, range(0x10FFFF, 0, -1)) if not pc.any(pc.match_substring(texts, c)).as_py())
    runs = pc.match_substring_regex(texts, r"[\t-\r \x{85}\p{Z}]{2}")
    marked = pc.replace_substring(pc.replace_substring(texts, " ", border + " "), "\n", border + "\n")
    return pc.split_pattern(pc.if_else(runs, texts, marked), border)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Encode:
    """Encoder with the ids of a byte-level BPE tokenizer file; special strings count as text.

    Where the file lists its tokens in merge order, tiktoken gives the same
    ids much faster.  It then encodes in one call all words that start with a
    blank or line feed and have no other white space at their ends, as these
    do not run together; the token lengths in bytes tell whose ids are whose.
    """
    slow = Tokenizer.from_str(tokenizer_json)
    slow.encode_special_tokens = True
    model = json.loads(tokenizer_json)["model"]
    vocab, merges = model["vocab"], model["merges"]
    pairs = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    n_ranks = 256 + len(pairs)
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)
    }

    def one_by_one(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in slow.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

    if [vocab.get(p) for p in pairs] != list(range(256, n_ranks)):
        return one_by_one
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if i < n_ranks}
    fast = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    token_bytes = np.zeros(n_ranks, np.int64)
    token_bytes[list(ranks.values())] = [len(t) for t in ranks]

    def encode(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(words, r"(?s)^[ \n][^\s\x{85}\p{Z}](.{0,1000}[^\s\x{85}\p{Z}\x0b])?$")
        plain = plain.to_numpy(zero_copy_only=False)
        joined, others = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
        word_ends = np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)
        text = joined.buffers()[2].slice(0, int(word_ends[-1])).to_pybytes().decode() if len(joined) else ""
        ids = fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        ends = np.searchsorted(np.cumsum(token_bytes[ids]), word_ends) + 1
        other_ids, other_lengths = one_by_one(others)
        lengths = np.zeros(len(words), np.int64)
        lengths[plain], lengths[~plain] = np.diff(ends, prepend=0), other_lengths
        # Both runs of ids are merged back into the order of the words.
        merged = np.zeros(len(ids) + len(other_ids), np.int32)
        from_plain = np.repeat(plain, lengths)
        merged[from_plain], merged[~from_plain] = ids, other_ids
        return merged, lengths

    return encode


def cut(n: int, capacity: int) -> list[int]:
    """Piece lengths of a document of ``n`` tokens: full sequences, the rest, and a part of the rest."""
    full, rest = divmod(n, capacity)
    tail = rest // TAIL
    return [capacity] * full + [p for p in (rest - tail, tail) if p]


def cut_documents(batches: Iterator[pa.RecordBatch], encode: Encode, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all documents in ``batches`` (``doc_id, text``), encoded slice by slice."""
    for batch in slices(batches, "text", SLICE_BYTES):
        ids, offsets = encode_texts(byte_level_words(batch.column("text")), encode)
        rows = []
        for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
            own = np.append(ids[a:b], END_OF_TEXT).astype("<u4")
            start = 0
            for length in cut(len(own), capacity):
                rows.append((doc, start, length, zlib.crc32(own[start : start + length]), len(own)))
                start += length
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` of every piece of every document."""

    def pieces(batches):
        return cut_documents(batches, word_encoder(tokenizer_json), capacity)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def differencing(sizes: np.ndarray, k: int) -> list[np.ndarray]:
    """Karmarkar-Karp: indices of ``sizes`` in ``k`` groups of nearly equal sums."""
    # A partial partition holds the sums of its k groups and one member of each (-1: none);
    # ``leader`` leads from every other member to that one.
    leader = np.arange(len(sizes))
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, members = np.zeros(k, np.int64), np.full(k, -1)
        sums[0], members[0] = size, i
        heap.append((-size, i, sums, members))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums, in_b = a + b[::-1], in_b[::-1]
        both = (in_a >= 0) & (in_b >= 0)
        leader[in_b[both]] = in_a[both]
        order = np.argsort(-sums)
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), i, sums - sums[-1], np.maximum(in_a, np.where(both, -1, in_b))[order]))
    while (leader[leader] != leader).any():
        leader = leader[leader]
    order = np.argsort(leader, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(leader[order])) + 1) if len(order) else []


def even_windows(sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Groups of ``sizes`` with nearly equal sums of at most ``capacity``, as few as differencing allows."""
    k = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        windows = differencing(sizes, k)
        if all(sizes[w].sum() <= capacity for w in windows):
            return windows
        k += 1


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 1024) -> DataFrame:
    """Every token of every document in exactly one sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, start`` (tokens of its document
    before it), ``length, ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens, sequence_id, offset`` (tokens before it in
    its sequence).  A document's ids are those of its text, nothing for a
    null or empty one, and a closing id 0.  An empty table gives no rows.
    Rows with equal or null ids are documents of their own.
    Only ``doc_id`` and ``text`` are read.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, capacity), "token-pieces")
    partial = F.col("length") < capacity
    tokens = pieces.where(partial).agg(F.sum("length")).first()[0] or 0
    cells = max(1, round(tokens / (WINDOWS * capacity)))

    def deal(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["doc_id", "start"], ignore_index=True)
        sizes = cell["length"].to_numpy()
        windows = even_windows(sizes, capacity)
        order = np.concatenate(windows)
        ends = [np.cumsum(sizes[w]) for w in windows]
        dealt = cell.iloc[order].copy()
        dealt["sequence_id"] = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
        dealt["sequence_id"] = 2 * (dealt["cell"].astype("int64") * (1 << 24) + dealt["sequence_id"])
        dealt["offset"] = np.concatenate(ends) - sizes[order]
        return dealt.drop(columns="cell")

    # Odd numbers are full pieces, even ones the windows of the cells.
    full = pieces.where(~partial).select(
        "*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    # By row, as many rows may have the same id or none.
    cell = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(cells)).alias("cell")
    schema = PIECES + ", sequence_id long, offset long"
    return pieces.where(partial).select("*", cell).groupBy("cell").applyInPandas(deal, schema).unionByName(full)
