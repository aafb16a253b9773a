"""Encoding of a document table with SentencePiece pieces, checked by decoding."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quire.llm.arrays import slices
from quire.llm.encoding import encode_texts
from quire.llm.unigram import Unigram, marked_words

SLICE_BYTES = 6 << 20


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, n_pieces, n_byte_pieces, ids_crc32, round_trip`` of every whole text.

    ``ids`` are the pieces of the most likely segmentation, ``n_byte_pieces``
    how many of them are single bytes of characters without a piece, and
    ``round_trip`` tells that decoding gives back the text.  A null or empty text has no pieces.
    """
    unigram = Unigram(model)
    is_byte = np.zeros(len(unigram.text), bool)
    is_byte[unigram.byte_ids] = True
    names = ["doc_id", "ids", "n_pieces", "n_byte_pieces", "ids_crc32", "round_trip"]
    types = ["long", "array<int>", "long", "long", "long", "boolean"]

    def encoded(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text")
            ids, offsets = encode_texts(marked_words(texts), unigram.encode)
            n_bytes = np.diff(np.concatenate([[0], np.cumsum(is_byte[ids])])[offsets])
            crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = [
                batch.column("doc_id").cast(pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                pa.array(np.diff(offsets)),
                pa.array(n_bytes.astype(np.int64)),
                pa.array(crc, pa.int64()),
                pc.equal(unigram.decode(ids, offsets), pc.fill_null(texts, "")),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(encoded, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))
