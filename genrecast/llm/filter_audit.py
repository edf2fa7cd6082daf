"""How quality filters interact: what each removes, alone and after others.

Whether a document fails a filter doesn't depend on the order of the filters, so
each text is read once, by a table-driven pass over its bytes, and documents are
counted by the set of filters that they fail. All orders are worked out from
those counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from genrecast.llm.common import table

#: The filters, by letter; bit i of a set of failures stands for letter i.
#: A: fewer than 50 words. B: under 65 % of the words distinct. C: over 5 % of
#: the characters capitals. D: has a symbol. E: repeats an earlier document.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"

# What a byte of UTF-8 is. Bits: part of a word, starts a character, A to Z, symbol.
WORD, STARTS, CAPITAL, SYMBOL = 1, 2, 4, 8
CLASSES = np.full(256, WORD, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
CLASSES[:0x80] |= STARTS
CLASSES[0xC0:] |= STARTS
CLASSES[ord("A"):ord("Z") + 1] |= CAPITAL
CLASSES[list(SYMBOLS)] |= SYMBOL
# What happens at a byte, by the state before it (0: between words, 1: in a
# word) and whether the byte belongs to a word. The second is also the next state.
NOTHING, BEGINS, ENDS = 0, 1, 2
EVENTS = np.array([[NOTHING, BEGINS], [ENDS, NOTHING]], np.uint8)

#: Bytes of text examined at a time; a longer text is examined by itself.
BYTES_AT_ONCE = 4_000_000
#: Words up to this many bytes are hashed and compared eight bytes at a time
#: for all words at once, longer ones one by one.
SHORT = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Spans of words in a buffer that ends with eight spare bytes."""

    def __init__(self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> None:
        self.content, self.starts, self.sizes, self.owner = content, starts, ends - starts, owner
        # The eight bytes from any place on, as one number.
        self.eight = np.ndarray(len(content) - 8, "<u8", content, strides=(1,))

    def piece(self, words: np.ndarray, at: int) -> np.ndarray:
        """Up to eight bytes of each word from its byte ``at`` on."""
        return self.eight[self.starts[words] + at] & _MASKS[np.minimum(self.sizes[words] - at, 8)]

    def whole(self, word: int) -> memoryview:
        return self.content[self.starts[word]:self.starts[word] + self.sizes[word]].data

    def hashes(self) -> np.ndarray:
        found = (self.owner.astype(np.uint64) + np.uint64(1)) * _MIX ^ self.sizes.astype(np.uint64)
        short = np.flatnonzero(self.sizes <= SHORT)
        for at in range(0, SHORT, 8):
            short = short[self.sizes[short] > at]
            found[short] = (found[short] ^ self.piece(short, at)) * _MIX
            found[short] ^= found[short] >> np.uint64(29)
        for word in np.flatnonzero(self.sizes > SHORT):
            found[word] ^= np.uint64(xxhash.xxh3_64_intdigest(self.whole(word)))
        return found

    def equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether pairs of words stand in the same text and have the same bytes."""
        same = (self.owner[one] == self.owner[other]) & (self.sizes[one] == self.sizes[other])
        left = np.flatnonzero(same & (one != other))
        for pair in left[self.sizes[one[left]] > SHORT]:
            same[pair] = self.whole(one[pair]) == self.whole(other[pair])
        left = left[self.sizes[one[left]] <= SHORT]
        for at in range(0, SHORT, 8):
            left = left[self.sizes[one[left]] > at]
            same[left] &= self.piece(one[left], at) == self.piece(other[left], at)
        return same

    def first_ones(self) -> np.ndarray:
        """One word of each set of equal words of a text.

        All words enter an open-addressing hash table together. A word takes a
        free slot, stops at a slot that holds an equal word, or goes on to the
        next slot; equal words always meet, as they try the same slots.
        """
        places = 1 << max(4, int(2 * len(self.starts)).bit_length())
        slots = np.full(places, -1, np.int64)
        wanted = (self.hashes() & np.uint64(places - 1)).astype(np.int64)
        waiting = np.arange(len(self.starts))
        while len(waiting):
            free = slots[wanted] < 0
            slots[wanted[free]] = waiting[free]
            on = ~self.equal(slots[wanted], waiting)
            waiting, wanted = waiting[on], (wanted[on] + 1) & (places - 1)
        return slots[slots >= 0]


def measure(content: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of texts that lie one after another in a buffer of UTF-8 bytes,
    text i from ``offsets[i]`` to ``offsets[i + 1]``."""
    n, size = len(offsets) - 1, int(offsets[-1])
    # Texts are read with a space after each, so that no word runs into the next one.
    gaps = np.arange(n + 1)
    spaced = np.full(size + n + 8, 0x20, np.uint8)
    spaced[np.arange(size) + np.repeat(gaps[:-1], np.diff(offsets))] = content[:size]
    bounds = offsets + gaps
    classes = CLASSES[spaced]
    in_word = classes & WORD
    events = EVENTS[np.concatenate([np.zeros(1, np.uint8), in_word[:-1]]), in_word]
    starts, ends = np.flatnonzero(events == BEGINS), np.flatnonzero(events == ENDS)
    owner = np.searchsorted(bounds, starts, "right") - 1

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, bounds))

    words = Words(spaced, starts, ends, owner)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "n_distinct": np.bincount(owner[words.first_ones()], minlength=n),
        "n_capitals": per_text(np.flatnonzero(classes & CAPITAL)),
        # The space after a text isn't part of it.
        "n_chars": per_text(np.flatnonzero(classes & STARTS)) - 1,
        "n_symbols": per_text(np.flatnonzero(classes & SYMBOL)),
    }


COUNTS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words, distinct words, capitals (A to Z), characters and symbols of each
    text; a null text counts as empty."""
    for batch in texts:
        batch = batch.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(batch.buffers()[1], np.int64)[batch.offset:batch.offset + len(batch) + 1]
        content = np.frombuffer(batch.buffers()[2] or b"", np.uint8)
        parts, start = [], 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
            parts.append(measure(content[offsets[start]:], offsets[start:stop + 1] - offsets[start]))
            start = stop
        whole = [np.concatenate([np.empty(0, np.int64), *(part[name] for part in parts)]) for name in COUNTS]
        yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()) for counts in whole], COUNTS)


def failures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``failed``, the set of the first four filters that a text fails, as bits."""
    c = F.col("_counts")
    tests = [
        c["n_words"] < 50,
        100 * c["n_distinct"] < 65 * c["n_words"],
        100 * c["n_capitals"] > 5 * c["n_chars"],
        c["n_symbols"] > 0,
    ]
    bits = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    return documents.withColumn("_counts", text_counts(text_col)).withColumn("failed", bits).drop("_counts")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (source), by the set of filters that they fail and by
    label: (part, failed, good, toxic, n).

    Of equal texts all but the one with the smallest id repeat an earlier one,
    and all fail the same other filters. So repeats need only be counted: all
    documents with a text less one. No table of repeats is joined to the
    documents, however often a text occurs.
    """
    rows = failures(documents.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")))
    rows = rows.select("doc_id", "part", "failed", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marked = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    rows = rows.join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    what = ["part", "failed", "good", "toxic"]
    # Copies are counted before the shuffle. Rows without id come after all others.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "good", "toxic")
    copies = rows.groupBy("digest", *what).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    leads = F.row_number().over(Window.partitionBy("digest").orderBy("first")) == 1
    copies = copies.withColumn("first", leads.cast("long"))
    repeated = F.col("failed") + (1 << FILTERS.index("E"))
    counts = F.array(
        F.struct("failed", F.col("first").alias("n")), F.struct(repeated.alias("failed"), (F.col("n") - F.col("first")).alias("n"))
    )
    return copies.select("part", "good", "toxic", F.inline(counts)).groupBy(*what).agg(F.sum("n").alias("n"))


def order_effects() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All (order, step), and per figure a matrix with a row for each of them
    and a column for each set of failures: whether such documents count."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, step) for order in orders for step in range(1, len(FILTERS) + 1)]
    sets = np.arange(1 << len(FILTERS))
    own = np.array([1 << FILTERS.index(order[step - 1]) for order, step in steps])[:, None]
    before = np.array([sum(1 << FILTERS.index(f) for f in order[:step - 1]) for order, step in steps])[:, None]
    fails, gone = (sets & own) > 0, (sets & before) > 0
    removed = (fails & ~gone).astype(np.int64)
    # Removed by the same filter at any step of any order.
    by_filter = (own == own.T).astype(np.int64) @ removed
    return steps, {
        "kept": ~fails & ~gone, "removed": removed, "redundant": fails & gone, "unique_fails": sets == own,
        "good_lost": removed, "toxic_lost": removed, "shapley": by_filter,
    }


EFFECTS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part of the corpus.

    ``documents`` has (doc_id, text, source), ``labels`` (doc_id, quality, toxic).
    A null text counts as empty and a null source as the empty string. Rows that
    repeat an id are documents of their own; of equal texts, one is the first.
    A document counts as good or toxic if any of its label rows says so. Without
    documents there are no rows. Other columns are ignored.
    """
    by_set = failure_counts(documents, labels)

    def sums(chosen) -> F.Column:
        return F.array(*[
            F.coalesce(F.sum(F.when((F.col("failed") == one) & chosen, F.col("n"))), F.lit(0)) for one in range(1 << len(FILTERS))
        ])

    parts = by_set.groupBy("part").agg(
        sums(F.lit(True)).alias("all"), sums(F.col("good")).alias("good"), sums(F.col("toxic")).alias("toxic")
    )

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, figures = order_effects()
        for batch in batches:
            for row in batch.to_pylist():
                of = {"good_lost": row["good"], "toxic_lost": row["toxic"]}
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(steps),
                    "filter_order": [order for order, _ in steps],
                    "step": pa.array([step for _, step in steps], pa.int32()),
                } | {name: matrix.astype(np.int64) @ np.array(of.get(name, row["all"])) for name, matrix in figures.items()})

    return parts.mapInArrow(effects, EFFECTS)


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the whole documents table, see :func:`audit`."""
    return audit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
