"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the subsequences they share: triples of letters in order,
with gaps, each gap costing a constant factor.  An insult with letters put in, left
out or set apart keeps most of its triples.  The machine sees words through a
few hundred landmark words (Nyström approximation); what it learns is then one
weight per triple, so scoring a text means looking up the triples of its words.

Labels say only that a text is toxic, not where.  Training therefore picks in each
toxic text the word that tells it apart best, learns from these words against
those of clean texts, and repeats.  A text scores as its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import slices

LETTERS = 64
SPAN = 6
GAP = 0.7
LANDMARKS = 300
WORDS_AT_ONCE = 4096
STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
SPACED = re.compile(r"(?:(?<=\s)|^)[^\W\d_](?:[\s.*_-]+[^\W\d_]){2,}(?=\s|$|[.,!?])")


def text_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text; letters set apart ("x y z") are one word."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    apart = pc.match_substring_regex(lower, r"(^|\s)\pL([\s.*_-]+\pL){2}([\s.*_,!?-]|$)")
    if pc.any(apart).as_py():
        joined = [SPACED.sub(lambda m: re.sub(r"[\W_]+", "", m.group()), t) for t in lower.filter(apart).to_pylist()]
        lower = pc.replace_with_mask(lower, apart, pa.array(joined, pa.string()))
    return pc.utf8_split_whitespace(lower)


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of every gapped triple of letters; word ends count as a letter."""
    text = "".join(f" {re.sub(r'[\W\d_]+', '', w)} " for w in words)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    code = np.where(points == 32, 0, np.where((points > 96) & (points < 123), points - 96, 27 + points % 37))
    # Blanks come in pairs, one before and one after each word.
    word = (np.cumsum(points == 32) - 1) // 2
    found = []
    for a, b in STEPS:
        n = max(len(code) - b, 0)
        inside = word[:n] == word[b:]
        value = (code[:n] * LETTERS + code[a : a + n]) * LETTERS + code[b:]
        found.append((word[:n][inside], value[inside], np.full(int(inside.sum()), GAP ** (b - 2))))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def norms(word: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(word, weight**2, n), 1e-9))


@dataclass
class Model:
    """Weight per triple, offset, and the line that turns a margin into log odds."""

    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Margin of each word; a few thousand at a time, as a word has many triples."""
        found = np.zeros(len(words))
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            word, code, weight = triples(some)
            sums = np.bincount(word, self.weights[code] * weight, len(some))
            found[start : start + len(some)] = sums / norms(word, weight, len(some))
        return found + self.offset

    def text_margins(self, words: pa.ListArray) -> np.ndarray:
        """Largest margin among the words of each text, and that of no word for an empty one."""
        coded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy().astype(np.int64)
        margins = self.margins(coded.dictionary.to_pylist())[coded.indices.to_numpy()] if len(coded) else np.zeros(0)
        return np.maximum.reduceat(np.append(margins, self.offset), offsets[:-1] - offsets[0]) * (
            np.diff(offsets) > 0
        ) + self.offset * (np.diff(offsets) == 0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.text_margins(text_words(texts)) + self.shift, -30, 30)))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised subsequence kernel of every word with every landmark."""
    at, code, weight = triples(landmarks)
    known = np.unique(code)
    columns = np.bincount(np.searchsorted(known, code) * len(landmarks) + at, weight, len(known) * len(landmarks))
    columns = columns.reshape(len(known), -1) / norms(at, weight, len(landmarks))
    rows = []
    for start in range(0, len(words), 512):
        some = words[start : start + 512]
        at, code, weight = triples(some)
        scale = norms(at, weight, len(some))
        place = np.minimum(np.searchsorted(known, code), len(known) - 1)
        hit = known[place] == code
        dense = np.bincount(at[hit] * len(known) + place[hit], weight[hit], len(some) * len(known))
        rows.append(dense.reshape(len(some), -1) @ columns / scale[:, None])
    return np.concatenate(rows)


def support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 10.0) -> np.ndarray:
    """Linear machine with squared hinge loss, both classes weighing the same, by Newton steps."""
    importance = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * penalty * len(y) / 100
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        some = x[active] * importance[active, None]
        new = np.linalg.solve(x[active].T @ some + 1e-3 * np.eye(len(w)), some.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = 0.5 * (w + new) if _ > 10 else new
    return w


def learn_words(insults: list[str], others: list[str], rng: np.random.Generator) -> Model:
    """Machine that tells the first words from the others through landmarks of both."""
    pick = lambda words, n: [words[i] for i in rng.permutation(len(words))[:n]]
    landmarks = pick(insults, LANDMARKS * 2 // 3) + pick(others, LANDMARKS // 3)
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    kept = values > 1e-6 * values[-1]
    whitening = vectors[:, kept] / np.sqrt(values[kept])
    x = kernel(insults + others, landmarks) @ whitening
    y = np.repeat([1.0, -1.0], [len(insults), len(others)])
    w = support_vectors(np.column_stack([x, np.ones(len(x))]), y)
    at, code, weight = triples(landmarks)
    share = (whitening @ w[:-1]) / norms(at, weight, len(landmarks))
    return Model(np.bincount(code, weight * share[at], LETTERS**3), float(w[-1]))


def log_odds(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, with smoothed labels."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * w)
    return float(w[0]), float(w[1])


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 3) -> Model:
    """Model from whole labelled texts.  With one class only, every text scores as its share."""
    if toxic.all() or not toxic.any():
        return Model(np.zeros(LETTERS**3), slope=0.0, shift=3.0 if len(toxic) and toxic.all() else -3.0)
    rng = np.random.default_rng(11)
    letters = lambda words: {re.sub(r"[\W\d_]+", "", w) for w in words}
    bags = [sorted(w for w in letters(words.as_py()) if len(w) > 2) for words in text_words(texts)]
    parts = lambda w: {w, w[:4] + "…", w[:5] + "…", w[:6] + "…"}
    seen = {True: Counter(), False: Counter()}
    for bag, label in zip(bags, toxic.tolist(), strict=True):
        seen[label].update({p for w in bag for p in parts(w)})
    n = {True: toxic.sum() + 2, False: (~toxic).sum() + 2}
    odds = lambda p: np.log((seen[True][p] + 1) / n[True]) - np.log((seen[False][p] + 1) / n[False])
    clean = sorted({w for bag, label in zip(bags, toxic, strict=True) if not label for w in bag})
    words = [bag for bag, label in zip(bags, toxic, strict=True) if label and bag]
    witnesses = [max(bag, key=lambda w: max(map(odds, parts(w)))) for bag in words]
    others = [clean[i] for i in rng.permutation(len(clean))[:6000]]
    for _ in range(rounds):
        model = learn_words(sorted(set(witnesses)), others, rng)
        witnesses = [bag[int(np.argmax(model.margins(bag)))] for bag in words]
        hardest = np.argsort(-model.margins(clean))[:2000] if clean else []
        others = sorted({*others, *(clean[i] for i in hardest)} - set(witnesses))
    model.slope, model.shift = log_odds(model.text_margins(text_words(texts)), toxic)
    return model


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 1500, max_chars: int = 20_000) -> Model:
    """Model from a bounded sample: at most ``max_texts`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  The
    sample is taken by a hash of ``doc_id``; texts over ``max_chars``
    characters do not serve for training.  Scoring always reads whole texts.
    """
    order = F.xxhash64(F.lit("sample"), F.col("doc_id"))
    picked = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(order).limit(max_texts) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sample.where(F.length("text").between(1, max_chars)).select("text", "toxic").toArrow()
    return train(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy() == 1)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` reduced to ``doc_id`` and ``score`` (0 to 1) of each whole text; a null counts as empty."""

    def scored(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose whole text scores below ``limit``."""

    def kept(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.scores(batch.column("text")) < limit))

    return docs.mapInArrow(kept, docs.schema)
