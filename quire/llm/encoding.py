"""Token ids of whole text columns, with every distinct word encoded once.

A corpus repeats its words, so a slice of texts is cut into words with Arrow,
the distinct ones are encoded, and the ids of each text are put together with
numpy.  The cut must lie where the tokenizer cuts too; each caller states why it
does.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quire.llm.arrays import gather

# From distinct words to all their ids in a row, and the number of ids of each word.
Encode = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

# Offsets and positions of the words take many times the bytes of the texts.
SLICE_BYTES = 2 << 20


def encode_texts(words: pa.ListArray, encode: Encode) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and the offsets of each text's ids."""
    coded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy().astype(np.int64)
    if not len(coded):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    ids, lengths = encode(coded.dictionary)
    starts, rows = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths[rows])])
    return ids[gather(starts[rows], lengths[rows])], ends[offsets - offsets[0]]
