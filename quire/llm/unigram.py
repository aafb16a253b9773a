"""SentencePiece encoding by the most likely segmentation, and decoding.

Pieces lie in a double-array trie over their bytes.  For all distinct words of a
slice at once, the trie finds every piece at every position and dynamic
programming keeps the best way to reach each position (Viterbi).  A character
without a piece falls back to one piece per byte.

The space marker of the vocabulary is a plain space here, and one more space
opens each text.  A marker character in a text is then an ordinary unknown
character, and decoding gives back exactly what was encoded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from quire.llm.arrays import gather

MARKER = "▁"
UNKNOWN = -1


@dataclass
class Trie:
    """Double array: the child of ``s`` for byte ``c`` is ``base[s] + c`` if ``check`` there is ``s``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def double_array(keys: dict[bytes, int]) -> Trie:
    """Trie of the keys; ``value`` is a key's number where one ends, else -1."""
    children: list[dict[int, int]] = [{}]
    number = [-1]
    for key, value in keys.items():
        node = 0
        for c in key:
            node = children[node].setdefault(c, len(children))
            if node == len(children):
                children.append({})
                number.append(-1)
        number[node] = value
    size = 3 * len(children) + 512
    base, check, final = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    place, free = {0: 0}, 256
    starts = [0] * len(children)
    # Nodes with many children come first, while there is room for them.  Each looks on
    # from where the last one of its size went; single children fill the holes.
    tried: dict[int, int] = {}
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        codes = sorted(children[node])
        if not codes:
            continue
        while taken[free]:
            free += 1
        start = free - codes[0] if len(codes) == 1 else tried.get(len(codes), 1)
        while any(taken[start + c] for c in codes):
            start += 1
        starts[node] = tried[len(codes)] = start
        for c in codes:
            taken[start + c] = 1
            place[children[node][c]] = start + c
    for node, at in place.items():
        base[at], final[at] = starts[node], number[node]
        for c in children[node]:
            check[starts[node] + c] = at
    return Trie(base, check, final)


class Unigram:
    """Pieces with log scores; encodes distinct words and decodes ids."""

    def __init__(self, model: bytes) -> None:
        """``model`` is a SentencePiece file with byte pieces.

        A unigram file has log scores.  The scores of a BPE file only rank its
        pieces, so there a piece's log score follows from its rank by Zipf's law.
        """
        pieces = SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        keys, self.scores, self.text = {}, np.full(len(ids), -1e9), [b""] * len(ids)
        raw = [pieces.get_score(i) for i in ids]
        ranked = all(s == round(s) for s in raw)
        for i in ids:
            if pieces.is_byte(i):
                byte = int(pieces.id_to_piece(i)[3:5], 16)
                self.byte_ids[byte], self.text[i] = i, bytes([byte])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                self.text[i] = pieces.id_to_piece(i).replace(MARKER, " ").encode()
                keys[self.text[i]] = i
                self.scores[i] = -math.log(2.7 - raw[i]) - math.log(math.log(len(ids))) if ranked else raw[i]
        self.trie = double_array(keys)
        self.unknown_score = min(self.scores[i] for i in keys.values()) - 10
        self.lengths = np.array([len(t) for t in self.text], np.int64)
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentation of every word in a row, and their number per word."""
        length = pc.binary_length(words).to_numpy().astype(np.int64)
        order = np.argsort(-length, kind="stable")
        first = words.take(pa.array(order))
        length = length[order]
        data = np.frombuffer(first.buffers()[2], np.uint8)[: int(length.sum())]
        data = np.append(data, np.zeros(1, np.uint8))
        begin = np.cumsum(length) - length
        # One place more than bytes per word, for its end.
        shift = np.arange(len(length))
        best = np.full(int(length.sum()) + len(length), -np.inf)
        piece, back = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)
        best[begin + shift] = 0
        for i in range(int(length[0]) if len(length) else 0):
            active = np.arange(np.searchsorted(-length, -i, "left"))
            active = active[best[begin[active] + shift[active] + i] > -np.inf]
            at = begin[active] + i
            lead = data[at]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            self._reach(best, piece, back, at + shift[active], width, self.unknown_score, UNKNOWN)
            state, d = np.zeros(len(active), np.int64), 0
            end = begin[active] + length[active]
            place = at + shift[active]
            while len(state):
                following = self.trie.base[state] + data[at + d].astype(np.int64)
                found = (self.trie.check[following] == state) & (at + d < end)
                state, at, end, place, d = following[found], at[found], end[found], place[found], d + 1
                value = self.trie.value[state]
                whole = value >= 0
                self._reach(best, piece, back, place[whole], d, self.scores[value[whole]], value[whole])
        return self._trace(piece, back, data, begin, shift, length, order)

    @staticmethod
    def _reach(best, piece, back, place, width, score, value) -> None:
        """Keep a piece of ``width`` bytes from ``place`` where it is the best way to its end."""
        end, total = place + width, best[place] + score
        better = total > best[end]
        end = end[better]
        best[end] = total[better]
        piece[end] = value if np.isscalar(value) else value[better]
        back[end] = width if np.isscalar(width) else width[better]

    def _trace(self, piece, back, data, begin, shift, length, order) -> tuple[np.ndarray, np.ndarray]:
        word, left = np.arange(len(length)), length.copy()
        found = [(np.zeros(0, np.int64),) * 4]
        while len(word := word[left[word] > 0]):
            place = begin[word] + shift[word] + left[word]
            width = back[place].astype(np.int64)
            left[word] -= width
            found.append((word, left[word], piece[place].astype(np.int64), width))
        word, start, ids, width = (np.concatenate(c) for c in zip(*found, strict=True))
        sort = np.lexsort((start, order[word]))
        word, start, ids, width = word[sort], start[sort], ids[sort], width[sort]
        copies = np.where(ids == UNKNOWN, width, 1)
        spread = np.repeat(ids, copies)
        bytes_at = gather(begin[word] + start, copies)
        spread = np.where(spread == UNKNOWN, self.byte_ids[data[bytes_at]], spread).astype(np.int32)
        return spread, np.bincount(order[word], copies, len(length)).astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the ids between the offsets, without the opening space."""
        lengths = self.lengths[ids]
        data = self.flat[gather(self.starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        some = np.diff(ends) > 0
        data = np.delete(data, ends[:-1][some])
        ends = ends - np.concatenate([[0], np.cumsum(some)])
        return pa.StringArray.from_buffers(len(some), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def marked_words(texts: pa.Array) -> pa.ListArray:
    """Texts with their opening space, cut before each run of spaces; pieces have spaces at their start only.

    An empty or null text has no words.
    """
    opened = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    border = next(c for c in map(chr, range(0x10FFFF, 0, -1)) if not pc.any(pc.match_substring(opened, c)).as_py())
    return pc.split_pattern(pc.replace_substring_regex(opened, "([^ ]) ", rf"\1{border} "), border)
