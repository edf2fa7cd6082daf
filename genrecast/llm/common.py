"""What the corpus operators share: folds, labelled samples and text batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts turned into Python objects at a time.
TEXTS_AT_ONCE = 256


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's id, as text, hashes (CRC-32) to the given fold; a null
    id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, null as empty, without holding Python
    copies of a whole batch."""
    column = column.cast(pa.large_binary())
    for start in range(0, len(column), TEXTS_AT_ONCE):
        for value in column.slice(start, TEXTS_AT_ONCE).to_pylist():
            yield value or b""


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def part_of(values: Column, first: Column, size: Column) -> Column:
    """Up to ``size`` (at least 1) values from position ``first`` on, which must
    exist. Unlike ``slice``, this takes no longer in a long array."""
    last = F.least(first + size, F.size(values)) - 1
    return F.transform(F.sequence(first, last), lambda i: F.get(values, i))


def split_words(text: Column, between: str) -> Column:
    """The parts of a text between matches of a pattern that takes in whole
    runs; none for null and empty texts."""

    def inner(parts: Column) -> Column:
        # Only the first and the last part can be empty.
        first = (F.get(parts, F.lit(0)) == "").cast("int")
        last = (F.get(parts, F.size(parts) - 1) == "").cast("int")
        return F.slice(parts, first + 1, F.greatest(F.lit(0), F.size(parts) - first - last))

    return let(F.split(F.coalesce(text, F.lit("")), between), inner)


_ODD_SPACE, _SINGLE_SPACE = re.compile(r" \s|\s "), re.compile(r"(?<=\S) (?=\S)")


class RecurringParts:
    """Encodes texts by parts, remembering those it has met.

    Byte-level tokenizers begin a new word at every single space, so texts can
    be cut there without changing their ids, and most parts recur. ``encode``
    takes a list of parts and returns the ids of each, as numbers or as
    little-endian bytes, four an id; ``cut`` is false for tokenizers that split
    texts in another way.
    """

    #: Parts remembered, of which those not met lately are forgotten, and
    #: characters of the longest.
    REMEMBERED, LONGEST = 500_000, 100

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int] | bytes]], cut: bool = True) -> None:
        self.encode, self.cut = encode, cut
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def parts(self, text: str) -> list[str]:
        if not self.cut or "\0" in text:
            return [text]
        marked = _SINGLE_SPACE.sub("\0 ", text) if _ODD_SPACE.search(text) else text.replace(" ", "\0 ")
        return marked.split("\0")

    def ids(self, batch: list[str]) -> list[np.ndarray]:
        """The ids of each text of a batch."""
        parts = [self.parts(text) for text in batch]
        if len(self.known) >= self.REMEMBERED // 2:
            self.older, self.known = self.known, {}
        missing = set().union(*parts).difference(self.known)
        again = self.older.keys() & missing
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        missing = list(missing - again)
        for part, ids in zip(missing, self.encode(missing)):
            self.known[part] = ids if type(ids) is bytes else np.array(ids, "<u4").tobytes()
        rows = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in parts]
        for part in missing:
            if len(part) > self.LONGEST:
                del self.known[part]
        return rows


def text_batches(column: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, some at a time."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield [text.decode() for text in texts(column.slice(start, TEXTS_AT_ONCE))]


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    learn: Column,
    rows_per_label: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Texts to learn a classifier from: (text, label, weight).

    At most about ``rows_per_label`` documents of each label, chosen by a hash
    of the id, so every run takes the same ones. ``weight`` is how many
    labelled documents each stands for. Rows without id or label are skipped;
    a repeated label row counts once.
    """
    known = labels.where(learn & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("label") == label, min(1.0, rows_per_label / size)).otherwise(share)
    unit = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.withColumn("share", share).where(unit < F.col("share")).distinct()
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # rows_per_label bounds the chosen side, whatever the corpus holds.
    return rows.join(F.broadcast(chosen), "_id").select("text", "label", F.try_divide(F.lit(1.0), "share").alias("weight"))
