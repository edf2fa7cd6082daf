"""Quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and stored as flat arrays,
which score a whole batch of documents with a few numpy steps per level.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import in_fold, labelled_sample, table, texts

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:?"
SYMBOLS = b"!#*$%&|<>=+_@^~/\\{}[]"

STATISTICS = (
    "log_words", "mean_word_length", "distinct_words", "repeats_of_previous_word",
    "repeated_lines", "words_per_line", "upper", "lower", "digits", "sentence_marks", "symbols",
)


def statistics(text: bytes) -> tuple[float, ...]:
    """The statistics of a whole text, in the order of STATISTICS; an empty
    text has zeros. Character shares are of the bytes outside white space."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    size = sum(map(len, words))

    def share(kind: bytes) -> float:
        return (len(text) - len(text.translate(None, kind))) / size

    return (
        float(np.log(len(words))),
        size / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        len(words) / len(lines),
        share(UPPER), share(LOWER), share(DIGITS), share(SENTENCE_MARKS), share(SYMBOLS),
    )


class Trees(NamedTuple):
    """Complete binary trees, one row each. Node i has children 2i+1 and 2i+2;
    a value above the threshold goes right. ``leaf`` is in log odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    @property
    def can_tell(self) -> bool:
        """Whether texts can differ in score; not if there was nothing to learn from."""
        return bool(self.leaf.any())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.feature))
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), np.int64)
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for _ in range(depth):
            right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        odds = self.start + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    min_weight: float = 1.0,
) -> Trees:
    """Boost trees on the logistic loss. Each split maximises the gain over
    histograms of gradients, one bin per quantile of a statistic."""
    weights = weights / weights.mean()
    mean = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T)], axis=1)
    odds = np.full(len(rows), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = weights * (labels - p), weights * p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            for f, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain[(h < min_weight) | (all_h - h < min_weight)] = 0
                gain = gain[:, : len(cuts)]
                cut = gain.argmax(axis=1)
                found = gain[np.arange(width), cut]
                better = np.flatnonzero(found > best)
                best[better] = found[better]
                feature[t, first + better] = f
                threshold[t, first + better] = cuts[cut[better]]
            right = rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node]
            node = 2 * node + 1 + right
        node -= inner
        g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
        leaf[t] = rate * g / (h + 1)
        odds += leaf[t, node]
    return Trees(feature, threshold, leaf, start)


def statistics_of(column: pa.Array) -> np.ndarray:
    rows = np.array([statistics(text) for text in texts(column)], np.float64)
    return rows.reshape(-1, len(STATISTICS))


def train(
    documents: DataFrame, labels: DataFrame, label_col: str, learn: Column, rows_per_label: int = 8000
) -> Trees:
    """Learn label 1 against 0 from a sample of labelled texts.

    Only the sample's statistics, one short row per text, reach the driver.
    Without labelled texts the model scores everything 0.5.
    """

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array(list(statistics_of(column)), pa.list_(pa.float64()))

    sample = labelled_sample(documents, labels, label_col, learn, rows_per_label)
    rows = sample.select(measure("text").alias("x"), "label", "weight").toPandas()
    if rows.empty:
        return Trees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), 0.0)
    return fit_trees(np.stack(rows["x"]), rows["label"].to_numpy(), rows["weight"].to_numpy())


def quality_score(text_col: str | Column, model: Trees) -> Column:
    """The probability that a text is of good quality, from the whole text.
    Null scores like an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(model.score(statistics_of(column)))

    return score(text_col)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted).

    Labels of a quarter of the documents, marked held_out, are not learnt
    from. One row per input row; documents without text are scored as empty.
    """
    documents = table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train(documents, table(spark, tables_dir, "labels"), "quality", ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
