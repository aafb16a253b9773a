"""Credentials in texts: candidates by their form, false positives removed by a random forest.

A candidate is the whole value after the name of a credential, the password in an
address, a key of a published format, or any run of at least 16 key characters with
a digit in it.  The forest sees its length, how its characters follow one another,
how much of it common words cover, the path of its document and the place and
words next to it.  It learns from labelled findings.  Where nobody has reviewed findings yet, ``labelled`` marks
them by the formats and names that providers publish.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import slices
from quire.llm.stored import stored

RUN = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
CONTEXT = 40
FINDINGS = "doc_id long, start long, stop long, candidate string, before string, after string, path string"
# Names that credentials are assigned to, and words that announce other long values.
KEY_NAMES = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth", "credential"]
KEY_NAMES += ["passphrase", "secret_key", "private_key", "authorization"]
OTHER_NAMES = ["commit", "sha1", "sha256", "md5", "checksum", "uuid", "hash", "digest", "phone", "card", "isbn", "http"]
PATH_WORDS = ["test", "example", "sample", "doc", "lock", "vendor", "config", "env"]
# Prefixes of well-known key formats.
KEY_PREFIX = r"^(AKIA|ASIA|ghp_|gho_|glpat-|xox[bp]-|sk_live_|AIza|SG\.)"
PREFIXED = re.compile(r"(?<![A-Za-z0-9])(?:ghp_|gho_|glpat-|xox[bp]-|sk_live_|SG\.)[A-Za-z0-9+/_.\-]{10,}(?<!\.)")
# A credential's name up to its = or :, also with a type or an arrow ("password: str =", "'token' =>").
ASSIGNED = rf"(?i:{'|'.join(KEY_NAMES)})[\"']?\s*(?::[ \t]*&?(?i:str|string|bytes)\b[^=\n]{{0,20}}=|[:=]+>?)"
SCHEME = r"(?:(?i:bearer|basic)[ \t]+)?"
NAME = re.compile(rf"{ASSIGNED}[ \t]*{SCHEME}")
# A value in quotes goes to the closing one, any other to the next blank.
VALUE = re.compile(r"""(?!(?:""|'')(?:[\s,;)\]}]|$))(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|(\S+))""")
# scheme://user:password@host, but not a port.
ADDRESS = re.compile(r"""://[^\s/:@]*:(?!\d{1,5}(?:[/?#\s"'<>,]|$))(?:([^\s/?#"'<>]+)|((?:(?!://)\S)+?))@""")
# What precedes a value in the place of a credential.
NAMED_PLACE = rf"{ASSIGNED}\s*{SCHEME}[\"']?$"
ADDRESS_PLACE = r"(://|^)[^\s/:@]*:$"
# Values that say nothing: unset ones, references to variables, and a word of a sentence ("the secret: never give up").
UNSET = r"^((?i:none|null|nil|true|false)|\*+|\$\{[^}]*\}|\$[A-Z_]+|<[^>]*>|\{\{.*)[,;)\]}]*$"
SHORT_WORD = r"^[^\s\x21-\x40\x5b-\x60\x7b-\x7f]{1,15}[.,;:!?)]*$"
IN_SENTENCE = r"^ +[^\s\x21-\x40\x5b-\x60\x7b-\x7f]"


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and stop of every candidate in order; candidates that overlap are one."""
    spans, end = [], 0
    for m in NAME.finditer(text):
        # A name inside a value belongs to it, but a value such as "password:" can be a name itself.
        if m.end() >= end and (value := VALUE.match(text, m.end())):
            spans.append(value.span(value.lastindex))
            end = value.end()
    spans += [m.span(m.lastindex) for m in ADDRESS.finditer(text)]
    spans += [m.span() for pattern in (PREFIXED, RUN) for m in pattern.finditer(text)]
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a < merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def findings(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Candidates of every whole text with their place in characters (``start`` to ``stop``) and context.

    ``path`` names the column that says where a document comes from.  Null and
    empty texts have no findings.
    """

    def found(batches):
        for batch in slices(batches, "text"):
            rows = []
            for doc, text, where in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                for a, b in candidate_spans(text or ""):
                    rows.append((doc, a, b, text[a:b], text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT], where or ""))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], FIELDS)

    where = F.col(path).cast("string") if path else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), "text", where.alias("path")).mapInArrow(found, FINDINGS)


FIELDS = [field.split(" ")[0] for field in FINDINGS.split(", ")]


def labelled(found: DataFrame) -> DataFrame:
    """Findings with ``label``: 1 for a published key format and a value in the place of a credential, else 0.

    That place is after a credential's name or before the host of an address.
    Unset values, and short words that a sentence goes on after, are none.
    """
    value, before, after = F.col("candidate"), F.col("before"), F.col("after")
    word = value.rlike(SHORT_WORD) & before.rlike(r":\s+$") & after.rlike(IN_SENTENCE)
    placed = before.rlike(NAMED_PLACE) & ~word | before.rlike(ADDRESS_PLACE) & after.startswith("@")
    return found.withColumn("label", (value.rlike(KEY_PREFIX) | placed & ~value.rlike(UNSET)).cast("double"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often every run of at least three letters stands in all texts, in lower case."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


class Language:
    """Letter pairs and common words of ordinary text, from the ``word_counts`` of a whole corpus.

    All words count; the 500 most frequent ones and the ``max_pairs`` most
    frequent pairs have a number of their own, which only scripts with
    thousands of letters exceed.
    """

    def __init__(self, counts: DataFrame, max_pairs: int = 50_000) -> None:
        places = F.sequence(F.lit(1), F.length("word") - 1)
        pair = F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("pair")
        pairs = counts.select(pair, "n").groupBy("pair").agg(F.sum("n").alias("n"))
        total = counts.agg(F.sum(F.col("n") * (F.length("word") - 1))).first()[0] or 0
        common = pairs.orderBy(F.desc("n"), "pair").limit(max_pairs).collect()
        self.pairs = {r.pair: math.log((r.n + 1) / (total + 1000)) for r in common}
        self.unseen = -math.log(total + 1000)
        words = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(500).collect()]
        self.words = re.compile("|".join(map(re.escape, words)) or r"(?!)")

    def features(self, candidate: str, before: str, after: str, path: str) -> list[float]:
        lower, n = candidate.lower(), len(candidate)
        kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in candidate]
        line, rest = before.rsplit("\n", 1)[-1][-24:], after.split("\n", 1)[0][:12]
        near, place = (line + " " + rest).lower(), line.rstrip(" \t\"'")
        counts = Counter(candidate).values()
        return [
            float(n),
            sum(self.pairs.get(a + b, self.unseen) for a, b in zip(lower, lower[1:], strict=False)) / n,
            sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
            *(kinds.count(k) / n for k in "0Aa-"),
            -sum(c / n * math.log2(c / n) for c in counts),
            sum(len(m.group()) for m in self.words.finditer(lower)) / n,
            *(float(place.endswith(c)) for c in ("=", ":", ">")),
            *(float(line.endswith(c)) for c in (" ", '"', "'")),
            *(float(rest.startswith(c)) for c in (" ", "@", '"', "'")),
            float("://" in line),
            *(float(w in near) for w in KEY_NAMES + OTHER_NAMES),
            *(float(w in path.lower()) for w in PATH_WORDS),
        ]


def with_features(found: DataFrame, language: Language) -> DataFrame:
    """Findings with their feature vector."""
    names = ["candidate", "before", "after", "path"]

    @F.pandas_udf("array<double>")
    def features(candidate, before, after, path):
        import pandas as pd

        return pd.Series([np.array(language.features(*row)) for row in zip(candidate, before, after, path, strict=True)])

    return found.withColumn("features", array_to_vector(features(*names)))


def fit(reviewed: DataFrame, language: Language, max_findings: int = 5000) -> RandomForestClassificationModel | None:
    """Forest from findings with a ``label`` (0 or 1), at most ``max_findings`` of each, taken by hash.

    With labels of one kind only there is nothing to tell apart and no forest.
    """
    order = F.xxhash64("candidate", "doc_id", "start")
    kinds = [reviewed.where(F.col("label") == k).orderBy(order).limit(max_findings) for k in (0, 1)]
    sample = stored(kinds[0].unionByName(kinds[1]), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    # Rare forms of credentials have few examples, so every tree learns from all; they differ in the features they may use.
    forest = RandomForestClassifier(numTrees=30, maxDepth=12, seed=5, featuresCol="features", labelCol="label", bootstrap=False)
    return forest.fit(with_features(sample, language))


def scan(docs: DataFrame, path: str | None = None, reviewed: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, stop, candidate, score, secret`` of every candidate in every whole text.

    ``score`` is the forest's probability that the finding is a credential and
    ``secret`` tells whether it is at least 0.5.  ``reviewed`` are labelled
    findings to learn from; without them the rules of ``labelled`` label the
    findings of ``docs`` themselves.
    """
    found = stored(findings(docs, path), "findings")
    examples = labelled(found) if reviewed is None else reviewed
    language = Language(stored(word_counts(docs), "words"))
    forest = fit(examples, language)
    if forest is None:
        scored = labelled(found).withColumnRenamed("label", "score")
    else:
        likely: Column = vector_to_array("probability")[1]
        scored = forest.transform(with_features(found, language)).withColumn("score", likely)
    return scored.select("doc_id", "start", "stop", "candidate", "score", (F.col("score") >= 0.5).alias("secret"))


def redacted(docs: DataFrame, scanned: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """All rows of ``docs`` with their columns, every secret in ``text`` replaced by ``mark``.

    Rows with the same ``doc_id`` must have the same text.
    """
    spans = scanned.where("secret").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    text = F.col("text")
    part = lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int"))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    cut = F.aggregate(
        "_spans",
        zero,
        lambda s, x: F.struct(x["stop"].alias("at"), F.concat(s["done"], part(s["at"], x["start"]), F.lit(mark)).alias("done")),
        lambda s: F.concat(s["done"], part(s["at"], F.length(text).cast("long"))),
    )
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(cut)).select(docs.columns)
