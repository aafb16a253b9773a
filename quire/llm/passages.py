"""Removal of long passages that occur earlier in the corpus.

The corpus is a graph whose edges are all windows of 20 consecutive words; a
passage that repeats is a path that several documents walk.  Paths are compacted
before anything travels: consecutive windows that share their smallest group
of words (the anchor) become one row.  Equal windows have equal anchors, so

* a path that stands earlier in the same form repeats as a whole,
* a path whose anchor occurs in one form only does not repeat,
* where an anchor has several forms the graph branches.  Only the first
  path of each form is then compared window by window.

Every repeat carries the place of an earlier occurrence; a window at that very
place (a row that stands twice) is no repeat.  Words are compared by two
independent 64-bit fingerprints.

Equal paths of one slice of texts are reduced to the first before the shuffle,
so a passage in a third of all documents costs no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import gather, slices
from quire.llm.fingerprints import ascii_words, grams, joined, smallest, word_hashes
from quire.llm.stored import stored

ANCHOR = 6
SLICE_BYTES = 8 << 20
PLACE = ["doc", "version", "start"]
PATH = ["anchor", "path", *PLACE]
PATHS = "deal long, anchor long, path long, doc long, version long, start long, length int, source_doc long, source_start long"
REPEATS = "doc long, version long, start long, length int, source_doc long, source_start long"


def document() -> list[Column]:
    """``doc, version``: the id (a missing one is the smallest number) and a checksum that tells texts of one id apart."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long"))
    return [number.alias("doc"), F.coalesce(F.crc32("text"), F.lit(0).cast("long")).alias("version")]


def same_as_before(*columns: np.ndarray) -> np.ndarray:
    """Whether each row equals the one before it in all columns."""
    equal = np.ones(len(columns[0]), bool)
    equal[:1] = False
    for c in columns:
        equal[1:] &= c[1:] == c[:-1]
    return equal


def windows(words: pa.ListArray, size: int) -> tuple[np.ndarray, ...]:
    """``anchor, edge, row, start`` of every window of ``size`` words inside one text, and whether it starts with its anchor."""
    anchor_hash, edge_hash = word_hashes(words, (1, 2))
    width = min(ANCHOR, size)
    groups, edges = grams(anchor_hash, width), grams(edge_hash, size)
    anchors = smallest(groups, size - width + 1)
    offsets = words.offsets.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(words)), np.diff(offsets))
    inside = np.flatnonzero(row[: len(edges)] == row[size - 1 :])
    leading = groups[inside] == anchors[inside]
    return anchors[inside], edges[inside], row[inside], inside - offsets[row[inside]], leading


def compacted(anchor: np.ndarray, edge: np.ndarray, row: np.ndarray, leading: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows and hash of every path.

    A path ends where its anchor leaves the window, even if the same words follow
    again.  So no window stands twice in a path, and the first and the last
    one overlap and tell all its words.
    """
    goes_on = same_as_before(anchor, row)
    goes_on[1:] &= ~leading[:-1]
    first = np.flatnonzero(~goes_on)
    length = np.diff(np.append(first, len(anchor)))
    return first, length, joined(joined(edge[first], edge[first + length - 1]), length.astype(np.uint64))


def path_rows(batches: Iterator[pa.RecordBatch], size: int, single: bool) -> Iterator[pa.RecordBatch]:
    """All paths of whole texts, or with ``single`` each window of the runs in the column ``open`` as its own path."""
    for batch in slices(batches, "text", SLICE_BYTES):
        anchor, edge, row, start, leading = windows(ascii_words(batch.column("text")), size)
        if not len(anchor):
            continue
        if single:
            runs = batch.column("open")
            wanted, offsets = runs.flatten(), runs.offsets.to_numpy().astype(np.int64)
            in_row = np.repeat(np.arange(len(runs)), np.diff(offsets))
            lengths = wanted.field("length").to_numpy().astype(np.int64)
            first = np.searchsorted(row, in_row) + wanted.field("start").to_numpy()
            at = gather(first, lengths)
            length, path = np.ones(len(at), np.int64), edge[at]
        else:
            at, length, path = compacted(anchor, edge, row, leading)
        ids = [batch.column(c).to_numpy()[row[at]] for c in ("doc", "version")]
        columns = [anchor[at].view(np.int64), path.view(np.int64), *ids, start[at], length]
        order = np.lexsort(columns[4::-1])
        columns = [c[order] for c in columns]
        again = same_as_before(*columns[:2])
        head = np.flatnonzero(~again)[np.cumsum(~again) - 1]
        # Repeats are settled, so they are dealt out by their place and not by their path.
        deal = np.where(again, joined(columns[2].view(np.uint64), columns[4].view(np.uint64)).view(np.int64), columns[1 if single else 0])
        sources = [pa.array(columns[c][head], pa.int64(), mask=~again) for c in (2, 4)]
        plain = [pa.array(c, pa.int64()) for c in (deal, *columns[:5])]
        names = ["deal", *PATH, "length", "source_doc", "source_start"]
        yield pa.RecordBatch.from_arrays([*plain, pa.array(columns[5], pa.int32()), *sources], names)


def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats with an earlier place, and first paths of anchors with several forms without one.

    Rows come in the order of ``PATH``.  The last first path of a batch
    waits for the next batch, which may hold another form of its anchor.
    """
    names = [*PLACE, "length", "source_doc", "source_start"]
    held, branches = None, False
    for batch in batches:
        known = pc.is_valid(batch.column("source_doc"))
        if pc.any(known).as_py():
            yield batch.filter(known).select(names)
        rows = batch.filter(pc.invert(known))
        if held is not None:
            rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
        if not rows.num_rows:
            continue
        anchor, path, doc, version, start = (rows.column(c).to_numpy() for c in PATH)
        again = same_as_before(anchor, path)
        heads = np.flatnonzero(~again)
        head = heads[np.cumsum(~again) - 1]
        twice = (doc == doc[head]) & (version == version[head]) & (start == start[head])
        twin = same_as_before(anchor[heads])
        twin[0] |= branches
        forked = twin | np.append(twin[1:], False)
        repeats = np.flatnonzero(again & ~twice)
        first = heads[:-1][forked[:-1]]
        out = pa.Table.from_batches([rows.select(names[:4])]).take(np.concatenate([repeats, first])).combine_chunks()
        if out.num_rows:
            places = [pa.array(np.append(c[head[repeats]], np.zeros(len(first), np.int64)), mask=np.arange(out.num_rows) >= len(repeats)) for c in (doc, start)]
            yield pa.RecordBatch.from_arrays([*(c.chunk(0) for c in out.columns), *places], names)
        held, branches = rows.slice(int(heads[-1]), 1), bool(forked[-1])
    if held is not None and branches:
        yield held.select(names)


def per_document(repeats: DataFrame, name: str) -> DataFrame:
    return repeats.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length")).alias(name))


def repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Runs of windows whose words also start earlier: smaller ``doc_id``, or earlier in the same document.

    ``doc, version`` name the document (see ``document``), ``start`` is the first
    word of the first window and ``length`` the number of windows, each of
    ``size`` words.  ``source_doc, source_start`` is an earlier place of the
    same words.  Only ``doc_id`` (a number) and ``text`` are read.  Null and empty
    texts have no words.  A row that stands twice counts once.  Texts that share
    an id, or have none, are ordered by a checksum.
    """

    def sorted_paths(rows: DataFrame, single: bool) -> DataFrame:
        paths = rows.mapInArrow(lambda batches: path_rows(batches, size, single), PATHS)
        return paths.repartition("deal").sortWithinPartitions(*PATH).mapInArrow(settled, REPEATS)

    texts = docs.select(*document(), "text")
    found = stored(sorted_paths(texts, False), "passages")
    open_paths = per_document(found.where("source_doc is null"), "open")
    branched = sorted_paths(texts.join(open_paths, ["doc", "version"]), True)
    return found.union(branched).where("source_doc is not null")


def cut(texts: pa.Array, runs: pa.ListArray, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of their runs, words before and words removed."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    blank = (data == 32) | ((data > 8) & (data < 14))
    begins = ~blank
    begins[1:] &= blank[:-1]
    borders = ends[:-1][np.diff(ends) > 0]
    begins[borders] = ~blank[borders]
    first = np.flatnonzero(begins)
    words = np.searchsorted(first, ends)
    # Runs become differences at their borders, so overlapping ones count once.
    spans, offsets = runs.flatten(), runs.offsets.to_numpy().astype(np.int64)
    start = np.repeat(words[:-1], np.diff(offsets)) + spans.field("start").to_numpy()
    covered = np.bincount(start, minlength=len(first) + 1) - np.bincount(
        start + spans.field("length").to_numpy() + size - 1, minlength=len(first) + 1
    )
    kept = np.cumsum(covered)[: len(first)] == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    n_kept = np.diff(before[words])
    stay = kept[np.cumsum(begins, dtype=np.int32) - 1] & ~blank if len(first) else ~blank
    # The blank before a kept word stays, but for the first of a text.
    later = np.flatnonzero(kept & (before[:-1] > np.repeat(before[words[:-1]], np.diff(words))))
    stay[first[later] - 1] = True
    filled = np.where(blank, np.uint8(32), data)[stay]
    total = np.concatenate([[0], np.cumsum(stay)])[ends].astype(np.int32)
    result = pa.StringArray.from_buffers(len(texts), pa.py_buffer(total.tobytes()), pa.py_buffer(filled.tobytes()))
    return result, np.diff(words), np.diff(words) - n_kept


def without_passages(docs: DataFrame, passages: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row of ``docs``; kept words are joined by one blank."""

    def shortened(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            text, n_words, n_removed = cut(batch.column("text"), batch.column("runs"), size)
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), text]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    runs = per_document(passages, "runs")
    none = F.array().cast("array<struct<start: long, length: int>>")
    rows = docs.select("doc_id", *document(), "text").join(runs, ["doc", "version"], "left")
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("runs", none).alias("runs"))
    return rows.mapInArrow(shortened, "doc_id long, n_words long, n_removed long, kept_text string")
