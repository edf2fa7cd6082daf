"""Toxicity: class-conditional Kneser-Ney models over the letters of words.

One model is learnt from toxic texts and one from ordinary ones. A class
trusts its own counts of letter sequences as far as they reach; what remains
goes to shorter sequences whose continuation counts both classes share, so a
rare expression weighs about the same in both. Working on letters, the models
also know an insult with an ending that they never saw.

Toxic texts are ordinary prose with some toxic expressions in it. Their
likelihood therefore mixes both models, and a text's evidence is the
difference of the two log-likelihoods, normalised by the number of words. It is
taken over all words, as long texts repeat their toxic expressions, and over
distinct ones, as repeated lines would hide an expression; the stronger counts.
A logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import in_fold, labelled_sample, table, texts

#: Longest letter sequence, discount of a class's counts and of shared counts.
ORDER, CLASS_DISCOUNT, SHARED_DISCOUNT = 6, 2.0, 0.75
#: Share of toxic expressions in a toxic text, and words added to each text's
#: length so that a few words alone are weak evidence.
TOXIC_SHARE, EXTRA_WORDS = 0.02, 20
#: Words and letter sequences whose evidence a worker remembers before it starts anew.
REMEMBERED = 300_000
_SPACED = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """All lower-cased (A-Z) words; ASCII punctuation parts words."""
    return text.lower().translate(_SPACED).split()


class ToxicityModel:
    """Counts by letter sequence. ``own`` has those of each class, for the
    longest sequences and for those at the start of a word; ``shared`` has in
    how many ways a shorter sequence is preceded, over both classes."""

    def __init__(self, words: Iterable[tuple[bytes, int, int]]) -> None:
        self.own: dict[bytes, tuple[int, int]] = {}
        preceded: set[bytes] = set()
        for word, ordinary, toxic in words:
            word = b" " + word + b" "
            for end in range(2, len(word) + 1):
                longest = word[max(0, end - ORDER) : end]
                n0, n1 = self.own.get(longest, (0, 0))
                self.own[longest] = n0 + ordinary, n1 + toxic
                preceded.update(word[start:end] for start in range(max(0, end - ORDER), end - 1))
        self.contexts: dict[bytes, tuple[int, int, int, int]] = {}
        for sequence, (n0, n1) in self.own.items():
            a, b, c, d = self.contexts.get(sequence[:-1], (0, 0, 0, 0))
            self.contexts[sequence[:-1]] = a + n0, b + n1, c + (n0 > 0), d + (n1 > 0)
        self.shared = Counter(sequence[1:] for sequence in preceded)
        self.shared_sums: Counter[bytes] = Counter()
        self.shared_kinds: Counter[bytes] = Counter()
        for sequence, n in self.shared.items():
            self.shared_sums[sequence[:-1]] += n
            self.shared_kinds[sequence[:-1]] += 1
        self.slope, self.offset = 0.0, 0.0
        self.known: dict[bytes, float] = {}
        self.letters: dict[bytes, float] = {}

    def shared_probability(self, sequence: bytes) -> float:
        """Of the last letter after the ones before it, by shared counts."""
        p = 1 / 256
        for start in range(len(sequence) - 1, -1, -1):
            part = sequence[start:]
            if n := self.shared_sums.get(part[:-1], 0):
                spare = SHARED_DISCOUNT * self.shared_kinds[part[:-1]] * p
                p = (max(self.shared.get(part, 0) - SHARED_DISCOUNT, 0) + spare) / n
        return p

    def letter_evidence(self, sequence: bytes) -> float:
        """How much likelier the last letter is in a toxic expression, in nats."""
        context = self.contexts.get(sequence[:-1])
        if context is None:
            return 0.0
        lower, ratio = self.shared_probability(sequence[1:]), 0.0
        for sign, n, total, kinds in zip((-1, 1), self.own.get(sequence, (0, 0)), context[:2], context[2:]):
            spare = min(CLASS_DISCOUNT * kinds, total) * lower
            ratio += sign * math.log((max(n - CLASS_DISCOUNT, 0) + spare) / total if total else lower)
        return ratio

    def word_evidence(self, word: bytes) -> float:
        """How much likelier a toxic text is to have the word, in nats."""
        word, ratio, letters = b" " + word + b" ", 0.0, self.letters
        if len(letters) >= REMEMBERED:
            letters.clear()
        for end in range(2, len(word) + 1):
            sequence = word[max(0, end - ORDER) : end]
            value = letters.get(sequence)
            if value is None:
                value = letters[sequence] = self.letter_evidence(sequence)
            ratio += value
        return math.log(TOXIC_SHARE * math.exp(min(ratio, 500)) + 1 - TOXIC_SHARE)

    def evidence(self, column: pa.Array) -> np.ndarray:
        """The evidence of each whole text; 0 without words."""
        found, known = [], self.known
        for text in texts(column):
            words = words_of(text)
            once = total = 0.0
            distinct = Counter(words)
            for word, n in distinct.items():
                value = known.get(word)
                if value is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    value = known[word] = self.word_evidence(word)
                once += value
                total += n * value
            found.append(max(total / (len(words) + EXTRA_WORDS), once / (len(distinct) + EXTRA_WORDS)))
        return np.array(found, np.float64)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(column) + self.offset, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a light
    ridge that keeps separable samples finite."""
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], axis=1)
    weights, curve = weights / weights.sum(), np.zeros(2)
    ridge = 1e-4 * np.eye(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        bend = rows.T @ (rows * (weights * p * (1 - p))[:, None]) + ridge
        step = np.linalg.solve(bend, rows.T @ (weights * (y - p)) - ridge @ curve)
        curve += np.clip(step, -1, 1)
    return float(curve[0] / scale), float(curve[1])


def train(
    documents: DataFrame, labels: DataFrame, label_col: str, learn: Column, rows_per_label: int = 1500
) -> ToxicityModel:
    """Learn label 1 (toxic) against 0 from a sample of labelled texts.

    Two thirds of the sample give the counts, of texts that have a word, summed
    in Spark, the rest the logistic curve. Without texts of both labels, all score 0.5.
    """
    sample = labelled_sample(documents, labels, label_col, learn, rows_per_label)
    for_curve = F.pmod(F.xxhash64("text"), F.lit(3)) == 0

    @F.arrow_udf("array<binary>")
    def split(column: pa.Array) -> pa.Array:
        return pa.array([list(set(words_of(text))) for text in texts(column)], pa.list_(pa.binary()))

    toxic = F.col("label") == 1
    words = sample.where(~for_curve).select(toxic.cast("int").alias("toxic"), F.explode(split("text")).alias("word"))
    counts = words.groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1"))
    model = ToxicityModel((bytes(r["word"]), r["n0"], r["n1"]) for r in counts.toLocalIterator())

    @F.arrow_udf("double")
    def evidence(column: pa.Array) -> pa.Array:
        return pa.array(model.evidence(column))

    rows = sample.where(for_curve).select(evidence("text").alias("x"), toxic.alias("y"), "weight").toPandas()
    if rows["y"].nunique() == 2:
        model.slope, model.offset = fit_curve(rows["x"].to_numpy(), rows["y"].to_numpy(float), rows["weight"].to_numpy())
    return model


def toxicity_score(text_col: str | Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, from all its words. Null scores
    like an empty text, by the logistic curve's offset alone."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(model.score(column))

    return score(text_col)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted).

    Labels of a third of the documents, marked held_out, are not learnt from.
    One row per input row; documents without text are scored as empty.
    """
    documents = table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = train(documents, table(spark, tables_dir, "labels"), "toxic", ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
