"""Language-model scores from a compact n-gram trie.

Every word, and every pair of words that occurs at least twice, is in the
model, so it grows with the corpus. Pairs get their own probability,
discounted; what is left of a word's followers goes back to single words
(Katz backoff).

The trie is split into shards by first word. Tasks build them and write them to
the checkpoint folder; no machine holds more than a few. To be scored, a text's
pairs go to the shards of their first words, and the results are added up.
Between tasks, tokens travel as packed columns of many tokens each.

A shard keeps words and their followers as Elias-Fano sequences, which need a
few bits per entry, and probabilities as one-byte codes. A pair is found by a
successor search among the followers of its first word only.
"""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import TEXTS_AT_ONCE, in_fold, table, texts
from genrecast.llm.files import read_part, write_new
from genrecast.session import work_dir

#: How often a pair of words must occur to get a probability of its own.
LEAST_PAIR = 2
DISCOUNT = 0.5
#: What base probabilities add to each count.
ADDED = 0.1
#: The word that stands for the end of a text, and its code. No word is white space.
END_WORD, END = b"\n", 0
#: Tokens that a task packs at a time, and tokens per shard of the trie.
TOKENS_AT_ONCE, TOKENS_PER_SHARD = 2_000_000, 10_000_000
#: Texts from which short codes are chosen, and how many words get one.
CODE_TEXTS, SHORT_CODES = 2000, 65_000
_ONES = np.array([[i for i in range(8) if byte >> i & 1] + [0] * (8 - byte.bit_count()) for byte in range(256)], np.int64)


class Codes(dict[bytes, int]):
    """Words' codes: small numbers for the given common words, which pack well,
    and hashes from 2**63 on for all others."""

    def __missing__(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word) | 1 << 63

    def of(self, text: bytes) -> np.ndarray:
        """The codes of the lower-cased (A-Z) words and of the text's end."""
        words = text.lower().split()
        words.append(END_WORD)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def chunks(batches: Iterable[pa.RecordBatch], codes: Codes) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(codes, tokens per text, last column) of about TOKENS_AT_ONCE tokens of
    whole texts at a time. Texts are in the first column."""
    parts, ids, size = [], [], 0
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            piece = batch.slice(start, TEXTS_AT_ONCE)
            parts += map(codes.of, texts(piece.column(0)))
            ids.append(piece.column(piece.num_columns - 1))
            size += sum(map(len, parts[-len(piece) :]))
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(parts), np.array([*map(len, parts)]), pa.concat_arrays(ids)
                parts, ids, size = [], [], 0
    if parts:
        yield np.concatenate(parts), np.array([*map(len, parts)]), pa.concat_arrays(ids)


def words_before(codes: np.ndarray) -> np.ndarray:
    """The word before each token; before a text comes END."""
    return np.append(np.uint64(END), codes[:-1])


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed with equal bytes side by side."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 1)


def unpack(data: bytes, types: str) -> list[np.ndarray]:
    kinds = [np.dtype(t) for t in types.split()]
    content, at, columns = np.frombuffer(zstandard.decompress(data), np.uint8), 0, []
    size = len(content) // sum(k.itemsize for k in kinds)
    for kind in kinds:
        planes = content[at : at + size * kind.itemsize].reshape(kind.itemsize, size)
        columns.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += size * kind.itemsize
    return columns


def deal(places: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(place, its rows, packed) for each place, the rows in their order."""
    if len(places):
        order = np.argsort(places.astype(np.min_scalar_type(places.max())), kind="stable")
        starts = np.flatnonzero(np.diff(places[order], prepend=-1))
        for own in np.split(order, starts[1:]):
            yield int(places[own[0]]), pack(*(c[own] for c in columns))


def shard_of(codes: np.ndarray, shards: int) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def counted(after: np.ndarray, before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, sorted, with the sum of its counts."""
    order = np.lexsort((before, after))
    after, before, n = after[order], before[order], n[order]
    new = np.flatnonzero(np.append(True, (after[1:] != after[:-1]) | (before[1:] != before[:-1]))[: len(after)])
    return after[new], before[new], np.add.reduceat(n, new)


def by_place(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each place, from batches sorted by it, without the place."""
    rows = ((place.as_py(), *rest) for batch in batches for place, *rest in zip(*batch.columns))
    for place, own in groupby(rows, lambda row: row[0]):
        yield place, (tuple(v.as_py() for v in row[1:]) for row in own)


def together(rows: DataFrame, tasks: int) -> DataFrame:
    """The rows of a place side by side in one task."""
    return rows.repartition(tasks, "place").sortWithinPartitions("place")


class EliasFano:
    """A non-decreasing sequence: low bits in an array, high bits in unary."""

    FIELDS = ("low", "high", "before")

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray) -> None:
        self.low, self.high, self.before = low, high, before

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        """The low part has 8 or 16 bits, whichever leaves about one high bit
        per value."""
        values = values.astype(np.int64)
        kind = np.uint8 if not len(values) or values[-1] < len(values) << 12 else np.uint16
        shift = 8 * np.dtype(kind).itemsize
        ones = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1 if len(ones) else 1) * 64, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        before = np.append(0, np.cumsum(np.bitwise_count(high.view("<u8")), dtype=np.int64))
        return cls((values & (1 << shift) - 1).astype(kind), high, before)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        word = np.searchsorted(self.before, at, side="right") - 1
        rest = at - self.before[word]
        own = self.high.reshape(-1, 8)[word]
        sums = np.cumsum(np.bitwise_count(own), axis=1, dtype=np.int64)
        byte = (sums <= rest[:, None]).sum(axis=1)
        row = np.arange(len(at))
        rest = rest - np.where(byte > 0, sums[row, byte - 1], 0)
        one = word * 64 + byte * 8 + _ONES[own[row, byte], rest]
        return (one - at << 8 * self.low.itemsize) + self.low[at]

    def successor(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first place in [start, end) whose value is not smaller."""
        start, end = start.copy(), end.copy()
        while len(open_ := np.flatnonzero(start < end)):
            middle = (start[open_] + end[open_]) // 2
            smaller = self[middle] < values[open_]
            start[open_[smaller]] = middle[smaller] + 1
            end[open_[~smaller]] = middle[~smaller]
        return start


class Trie:
    """Words by code, and under each the words that follow it.

    Followers are stored as numbers in a list of their own, ``after``, plus the
    last value of the word before, so that the whole level keeps rising. All
    logarithms are to base 10.
    """

    def __init__(self, parts: dict[str, np.ndarray]) -> None:
        self.words, self.word, self.backoff = parts["words"], parts["word"], parts["backoff"]
        self.after, self.after_word = parts["after"], parts["after_word"]
        self.codes, self.book = parts["codes"], parts["book"]
        self.pointers = EliasFano(*(parts[f"pointers.{f}"] for f in EliasFano.FIELDS))
        self.followers = EliasFano(*(parts[f"followers.{f}"] for f in EliasFano.FIELDS))

    @staticmethod
    def build(
        words: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], total: float
    ) -> dict[str, np.ndarray]:
        """``words``: sorted codes; ``pairs``: first and second word, count of the
        pair and of its second word; ``total``: the divisor of base probabilities."""
        size, (before, second_words, pair_counts, second_counts) = len(words), pairs
        after, places, second = np.unique(second_words, return_index=True, return_inverse=True)
        first = np.searchsorted(words, before)
        order = np.lexsort((second, first))
        first, second, pair_counts = first[order], second[order], pair_counts[order]
        after_own = (second_counts[places] + ADDED) / total
        given = (pair_counts - DISCOUNT) / counts[first]
        left = 1 - np.minimum(np.bincount(first, given, size), 0.999999)
        backoff = np.log10(left / (1 - np.minimum(np.bincount(first, after_own[second], size), 0.999999)))
        logs = np.log10(given)
        book = np.unique(np.quantile(logs, np.linspace(0, 1, 256))) if len(logs) else np.zeros(1)
        codes = np.searchsorted((book[1:] + book[:-1]) / 2, logs)
        pointers = np.searchsorted(first, np.arange(size + 1))
        last = np.zeros(size + 1, np.int64)
        has = np.flatnonzero(np.diff(pointers))
        last[has + 1] = second[pointers[has + 1] - 1] + 1
        parts = {
            "words": words, "word": np.log10((counts + ADDED) / total), "backoff": backoff,
            "after": after, "after_word": np.log10(after_own), "codes": codes.astype(np.uint8), "book": book,
        }
        for name, values in (("pointers", pointers), ("followers", second + np.cumsum(last)[first])):
            level = EliasFano.build(values)
            parts |= {f"{name}.{f}": getattr(level, f) for f in EliasFano.FIELDS}
        return parts

    @staticmethod
    def number(words: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The codes' places in a sorted list of words, -1 for those not in it."""
        if not len(words):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
        return np.where(words[at] == codes, at, -1)

    def gains(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """How much the word before, given by its number, changes the
        log-probability of a word, given by its number among followers."""
        gain = np.where(before >= 0, self.backoff[before], 0.0) if len(self.words) else np.zeros(len(before))
        both = np.flatnonzero((before >= 0) & (after >= 0))
        if not len(both):
            return gain
        pairs, which = np.unique(before[both] * len(self.after) + after[both], return_inverse=True)
        first, second = np.divmod(pairs, len(self.after))
        start, end = self.pointers[first], self.pointers[first + 1]
        # Values of one word's followers rise from the last value before them.
        base = np.where(start > 0, self.followers[np.maximum(start - 1, 0)] + 1, 0)
        at = self.followers.successor(base + second, start, end)
        place = np.minimum(at, len(self.codes) - 1)
        known = (at < end) & (self.followers[place] == base + second)
        found = np.where(known, self.book[self.codes[place]] - self.after_word[second], self.backoff[first])
        gain[both] = found[which]
        return gain


def save(parts: dict[str, np.ndarray], folder: str) -> str:
    """Write a shard to a new file and return its name."""
    np.savez(content := io.BytesIO(), **parts)
    return write_new(folder, ".trie", content.getvalue())


def load(folder: str, name: str) -> Trie:
    with np.load(io.BytesIO(read_part(folder, name))) as parts:
        return Trie(dict(parts))


def choose_codes(documents: DataFrame, text_col: str) -> tuple[dict[bytes, int], int]:
    """(short codes for words that are common in a sample, estimated number of
    tokens). They change how much is sent and in how many parts, not the scores."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(word for batch in batches for text in texts(batch.column(0)) for word in [*text.lower().split(), END_WORD])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    share = min(1.0, CODE_TEXTS / max(1, documents.count()))
    counts = documents.sample(share, seed=1).select(text_col).mapInArrow(words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tokens = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("word") != END_WORD).orderBy(F.desc("n"), "word").limit(SHORT_CODES).collect()
    return {END_WORD: END} | {bytes(r["word"]): i for i, r in enumerate(common, 1)}, int(tokens / share)


def score_texts(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row.

    Learns from the rows for which ``learn`` is true and scores all of them.
    Tokens are the lower-cased (A-Z) words of the whole text and its end; null
    is an empty text. ``base_score`` adds up single-word probabilities with
    0.1 added to each count, ``score`` is the model's log10 probability.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "ngrams")
    short, tokens = choose_codes(documents, text_col)
    shards = max(12, -(-tokens // TOKENS_PER_SHARD))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of pairs, to the shard of the second word."""
        for codes, _, _ in chunks(batches, Codes(short)):
            found = counted(codes, words_before(codes), np.ones(len(codes), np.int64))
            yield pa.RecordBatch.from_pylist([{"place": p, "data": d} for p, d in deal(shard_of(found[0], shards), *found)], packed)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every token is the second word of one pair, so a word's pairs add up
        to its count. It stays in its shard, with the number of tokens and
        words there; pairs go on to the shard of their first word."""
        for shard, rows in by_place(batches):
            waiting, size, least = [], 0, TOKENS_AT_ONCE
            for (data,) in rows:
                waiting.append(unpack(data, "u8 u8 i8"))
                size += len(waiting[-1][0])
                if size >= least:
                    waiting = [counted(*map(np.concatenate, zip(*waiting)))]
                    size = len(waiting[0][0])
                    least = 2 * size + TOKENS_AT_ONCE
            after, before, n = counted(*map(np.concatenate, zip(*waiting)))
            starts = np.flatnonzero(np.append(True, after[1:] != after[:-1]))
            counts = np.add.reduceat(n, starts)
            every = np.repeat(counts, np.diff(np.append(starts, len(after))))
            often = n >= LEAST_PAIR
            found = [{"place": shard, "tokens": int(counts.sum()), "words": len(starts), "data": pack(after[starts], counts)}]
            found += [{"place": p, "data": d} for p, d in deal(shard_of(before[often], shards), *(c[often] for c in (before, after, n, every)))]
            yield pa.RecordBatch.from_pylist(found, of_shards)

    packed = pa.schema([("place", pa.int64()), ("data", pa.binary())])
    of_shards = pa.schema([("place", pa.int64()), ("tokens", pa.int64()), ("words", pa.int64()), ("data", pa.binary())])
    learnt = documents.where(learn).select(F.col(text_col).alias("text")).mapInArrow(pairs, "place long, data binary")
    counts = together(learnt, shards).mapInArrow(words, "place long, tokens long, words long, data binary").checkpoint()
    size = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("words"), F.lit(0)).alias("v")).first()
    total = size["n"] + ADDED * (size["v"] + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in by_place(batches):
            own, n, parts = None, 0, [[np.zeros(0, t) for t in ("u8", "u8", "i8", "i8")]]
            for tokens, _, data in rows:
                if tokens is None:
                    parts.append(unpack(data, "u8 u8 i8 i8"))
                else:
                    own, n = unpack(data, "u8 i8"), tokens
            name = save(Trie.build(*own, tuple(map(np.concatenate, zip(*parts))), total), folder)
            yield pa.RecordBatch.from_pylist([{"place": shard, "tokens": n, "name": name}])

    # A row per shard.
    built = together(counts, shards).mapInArrow(build, "place long, tokens long, name string").collect()
    names = {r["place"]: r["name"] for r in built}
    # Very common words make large shards, which several tasks read.
    readers = np.ones(shards, np.int64)
    for r in built:
        readers[r["place"]] += r["tokens"] // (2 * TOKENS_PER_SHARD)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs to the shard of their first word, and the texts' ids."""
        for number, (codes, sizes, ids) in enumerate(chunks(batches, Codes(short))):
            chunk = TaskContext.get().partitionId() << 32 | number
            before, text = words_before(codes), np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            shard = shard_of(before, shards)
            found = [{"place": p, "chunk": chunk, "data": d} for p, d in deal(shard + shards * (chunk % readers[shard]), text, before, codes)]
            with pa.ipc.new_stream(out := io.BytesIO(), pa.schema([(id_col, ids.type)])) as stream:
                stream.write(pa.RecordBatch.from_arrays([ids], [id_col]))
            yield pa.RecordBatch.from_pylist([*found, {"place": chunk % shards, "chunk": chunk, "ids": out.getvalue()}], asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's pairs in a shard, back to the texts' chunk."""
        for place, rows in by_place(batches):
            name = names.get(place % shards)
            trie = load(folder, name) if name else None
            for chunk, ids, data in rows:
                if data is not None:
                    text, before, after = unpack(data, "u4 u8 u8")
                    own, which = np.unique(text, return_inverse=True)
                    first = Trie.number(trie.words, before) if trie else np.full(len(text), -1)
                    base, gains = np.full(len(text), np.log10(ADDED / total)), np.zeros(len(text))
                    if trie:
                        base = np.where(first >= 0, trie.word[first], base)
                        gains = trie.gains(first, Trie.number(trie.after, after))
                    data = pack(
                        own, np.bincount(which).astype(np.uint32), np.bincount(which, first >= 0).astype(np.uint32),
                        np.bincount(which, base), np.bincount(which, gains),
                    )
                yield pa.RecordBatch.from_pylist([{"place": chunk, "ids": ids, "data": data}], answered)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in by_place(batches):
            ids, parts = None, []
            for own_ids, data in rows:
                if own_ids is None:
                    parts.append(unpack(data, "u4 u4 u4 f8 f8"))
                else:
                    ids = pa.ipc.open_stream(own_ids).read_all().column(0).combine_chunks()
            text, *sums = map(np.concatenate, zip(*parts))
            n, known, base, gain = (np.bincount(text, s, len(ids)) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (n.astype(np.int64), known.astype(np.int64), np.full(len(ids), size["n"]), base, base + gain))],
                [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    asked = pa.schema([("place", pa.int64()), ("chunk", pa.int64()), ("ids", pa.binary()), ("data", pa.binary())])
    answered = pa.schema([("place", pa.int64()), ("ids", pa.binary()), ("data", pa.binary())])
    rows = documents.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    questions = rows.mapInArrow(ask, "place long, chunk long, ids binary, data binary")
    answers = together(questions, int(readers.sum())).mapInArrow(answer, "place long, ids binary, data binary")
    kind = documents.schema[id_col].dataType.simpleString()
    return together(answers, shards).mapInArrow(
        add_up, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document, one row per input row. A tenth of
    the documents, marked held_out, are not learnt from."""
    held_out = in_fold("doc_id", 10, 0)
    scored = score_texts(table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
