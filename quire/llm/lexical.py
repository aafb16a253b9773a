"""Documents ranked for queries by the words they share, through dense matrix products.

Documents are first reduced to counts of the queries' words.  A task then
multiplies tiles: the weights of some queries over a part of their
vocabulary times the impacts of some documents over the same words.  All
factors are whole numbers and a tile's sums stay below 2**53, so products in
double precision are exact; sums over several parts add up in 64-bit integers.

Each task keeps the best documents per query, all equal scores included until
ties are settled by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.arrays import ragged, slices
from quire.llm.fingerprints import ascii_words
from quire.llm.stored import stored

QUERY_BYTES = 8 << 20
TILE_QUERIES, TILE_TERMS, TILE_DOCS = 256, 4096, 1024
# Letters and digits stay, with A-Z in lower case; other ASCII characters part terms.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
NO_ID = -(2**63)


def terms(texts: pa.Array) -> pa.ListArray:
    """Maximal runs of ASCII letters, digits and non-ASCII characters; a null has none."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    return ascii_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data)))


def weight(n_docs: int, n_with_term: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with_term + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Share of a term in a document's score: grows with its count, falls with the document's length; below a million."""
    size = 50 + (50 * lengths * n_docs) // max(n_terms, 1)
    return (1_000_000_000 * counts) // (1000 * counts + 20 * size)


def query_terms(queries: list) -> tuple[list, pa.StringArray, np.ndarray, np.ndarray]:
    """Ids of the queries, their vocabulary, and the (query, term) pairs."""
    found = terms(pa.array([q["text"] for q in queries], pa.string()))
    ids = sorted({q["item_id"] for q in queries}, key=lambda i: (i is not None, i))
    place = {item_id: n for n, item_id in enumerate(ids)}
    coded = found.flatten().dictionary_encode()
    row = np.repeat([place[q["item_id"]] for q in queries], np.diff(found.offsets.to_numpy())).astype(np.int64)
    pairs = np.unique(row * max(len(coded.dictionary), 1) + coded.indices.to_numpy())
    return ids, coded.dictionary, *np.divmod(pairs, max(len(coded.dictionary), 1))


def counted(docs: DataFrame, vocabulary: pa.StringArray) -> DataFrame:
    """``doc_id, length`` (in terms) of documents with a term, and ``terms, counts`` of the vocabulary in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = terms(batch.column("text"))
            length = np.diff(found.offsets.to_numpy()).astype(np.int64)
            at = pc.index_in(found.flatten(), value_set=vocabulary)
            known = pc.is_valid(at).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(length)), length)[known]
            pair, n = np.unique(row * len(vocabulary) + at.drop_null().to_numpy(), return_counts=True)
            row, term = np.divmod(pair, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(row, np.arange(len(length) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in (term, n)]
            ids = pc.fill_null(batch.column("doc_id"), NO_ID)
            rows = pa.RecordBatch.from_arrays([ids, pa.array(length), *lists], ["doc_id", "length", "terms", "counts"])
            yield rows.filter(pa.array(length > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>"
    )


class Best:
    """The ``k`` highest scores per query seen so far; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k, self.least, self.rows, self.size = k, np.ones(n_queries, np.int64), [], 0

    def add(self, first_query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[first_query : first_query + len(scores), None])
        self.rows.append((query + first_query, scores[query, doc], ids[doc]))
        self.size += len(query)
        if self.size > 4 * self.k * len(self.least) + 100_000:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """``query, score, id`` of the best, highest first per query."""
        rows = [np.concatenate(c) for c in zip(*self.rows, strict=True)] if self.rows else [np.zeros(0, np.int64)] * 3
        order = np.lexsort((rows[2], -rows[1], rows[0]))
        query = rows[0][order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = tuple(c[order][rank < self.k] for c in rows)
        last = rank == self.k - 1
        # Later documents with an equal score may still have a smaller id.
        self.least[query[last]] = rows[1][order][last]
        self.rows, self.size = [best], len(best[0])
        return best


def tile(row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: tuple[int, int], columns: tuple[int, int]) -> np.ndarray:
    """Dense part of a sparse matrix."""
    some = (row >= rows[0]) & (row < rows[1]) & (column >= columns[0]) & (column < columns[1])
    dense = np.zeros((rows[1] - rows[0], columns[1] - columns[0]))
    dense[row[some] - rows[0], column[some] - columns[0]] = value[some]
    return dense


def ranked_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``item_id, doc_id, score``: for each query the ``k`` best documents of every task."""
    ids, vocabulary, query, term = query_terms(queries)
    postings = stored(counted(docs, vocabulary), "term-counts")
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().to_numpy().tolist())
    weights = np.array([weight(n_docs, holders.get(t, 0)) for t in range(len(vocabulary))], np.int64)[term]
    # Terms of a tile of queries lie next to each other, so a tile of documents holds these only.
    groups = []
    for start in range(0, len(ids), TILE_QUERIES):
        end = min(start + TILE_QUERIES, len(ids))
        some = (query >= start) & (query < end)
        own, column = np.unique(term[some], return_inverse=True)
        parts = [
            tile(query[some], column, weights[some], (start, end), (at, min(at + TILE_TERMS, len(own))))
            for at in range(0, len(own), TILE_TERMS)
        ]
        groups.append((start, own, parts))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                rows = batch.slice(at, TILE_DOCS)
                found, offsets = ragged(rows.column("terms"))
                counts = ragged(rows.column("counts"))[0].astype(np.int64)
                doc = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
                value = impacts(counts, rows.column("length").to_numpy()[doc], n_docs, n_terms)
                for start, own, parts in groups:
                    column = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    hit = own[column] == found if len(own) else np.zeros(len(found), bool)
                    scores = np.zeros((len(parts[0]) if parts else 0, rows.num_rows), np.int64)
                    for number, part in enumerate(parts):
                        first = number * TILE_TERMS
                        impact = tile(column[hit], doc[hit], value[hit], (first, first + part.shape[1]), (0, rows.num_rows))
                        scores += (part @ impact).astype(np.int64)
                    best.add(start, scores, rows.column("doc_id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best.settle()], ["item", "score", "doc_id"])

    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    found = postings.mapInArrow(multiply, "item long, score long, doc_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; ids are
    numbers.  Equal scores go to the smaller ``doc_id``, documents without one
    first.  Texts that are null, or hold no term, find nothing and are not found.
    Rows of one ``item_id`` (or without one) are one query with all their terms.
    A document that stands twice is ranked twice.

    Queries are taken in blocks of about ``QUERY_BYTES``; each block reads the documents once.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.length("text") > 0)
    n_blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for block in range(n_blocks):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        if some:
            part = ranked_block(docs, some, k)
            found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
