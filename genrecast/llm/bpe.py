"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The ids of a text depend only on the merge ranks, and the last token of each
prefix fixes where its encoding came from. The transducer therefore reads a
word byte by byte and keeps, for the bytes not yet settled, the last token of
each prefix. A boundary is settled once no token of the vocabulary can still
reach back across it, which happens after a few bytes; then its tokens are
emitted. States and transitions are made when first met and then looked up.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import RecurringParts, table, text_batches

#: How a text is split before merging: English contractions, then runs of
#: letters, digits or other marks with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States kept by a worker before it starts anew.
REMEMBERED = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes words (pieces of text that merges never cross)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.extendable = {token[:n] for token in ranks for n in range(1, len(token))}
        self.longest = max(map(len, ranks))
        self.halves = functools.lru_cache(None)(self._halves)
        # Answers of _fits, by both tokens in one number.
        self.known_fits: dict[int, bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state: the token before the unsettled bytes, those bytes, and the
        # last token of each of their prefixes that still matters.
        self.states: list[tuple[int, bytes, tuple[int, ...]]] = [(-1, b"", ())]
        # What follows from it: where each of those last tokens begins, and where
        # a token may have begun that goes on. Most states share these with others.
        self.places: list[tuple[tuple[int, ...], tuple[int, ...]]] = [((), (0,))]
        self.shared = {self.places[0]: self.places[0]}
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merge(self, word: bytes) -> list[int]:
        """Encode by applying the best merge until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == len(self.ranks):
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> tuple[int, ...] | None:
        """The two tokens whose merge makes this one; none for a single byte, and
        None for a token that merging never makes."""
        word = self.bytes_of[token]
        if len(word) == 1:
            return ()
        if self.merge(word) != [token]:
            return None
        # Both halves are made on their own before they merge.
        for cut in range(1, len(word)):
            halves = self.ranks.get(word[:cut]), self.ranks.get(word[cut:])
            if None not in halves and max(self._made(half) for half in halves) < token and self._fits(*halves, token):
                return halves
        return None

    def _made(self, token: int) -> int:
        """When merging makes a token: at its rank; single bytes are there before."""
        return token if len(self.bytes_of[token]) > 1 else -1

    def _fits(self, left: int, right: int, until: int = 1 << 31) -> bool:
        """Whether two tokens stay as they are when they meet, up to a given rank.

        Their merges are undone, latest first. The parts that then meet must not
        have merged with each other before one of them was used up. Of equal
        merges, the one further left comes first.
        """
        if left < 0:
            return self.halves(right) is not None
        if self.halves(left) is None or self.halves(right) is None:
            return False
        while True:
            across = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if across is not None and across < until:
                return False
            made_left, made_right = self._made(left), self._made(right)
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                until, left = left, self.halves(left)[1]
            else:
                until, right = right + 1, self.halves(right)[0]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they meet."""
        pair = (left + 1) << 32 | right
        found = self.known_fits.get(pair)
        if found is None:
            if len(self.known_fits) >= REMEMBERED:
                self.known_fits.clear()
            found = self.known_fits[pair] = self._fits(left, right)
        return found

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        before, open_bytes, last = self.states[state]
        begins, starts = self.places[state]
        open_bytes += bytes((byte,))
        for start in starts:
            token = self.ranks.get(open_bytes[start:])
            if token is not None and self.fits(last[start - 1] if start else before, token):
                break
        last, begins = (*last, token), (*begins, start)
        # Tokens still to come start where the bytes read so far begin one.
        starts = [s for s in starts if open_bytes[s:] in self.extendable]
        starts.append(len(open_bytes))
        # The latest boundary that the encodings of all those prefixes share.
        settled = starts[-1]
        for other in starts:
            while settled != other:
                if settled > other:
                    settled = begins[settled - 1]
                else:
                    other = begins[other - 1]
        emitted = self._back(settled, last, begins) if settled else ()
        if settled:
            before = last[settled - 1] if settled in starts else -1
        elif starts[0]:
            before = -1
        # Forget the prefixes that no such token can follow: equal futures
        # then share a state.
        size = len(open_bytes) - settled
        kept, kept_begins = [-1] * size, [0] * size
        for end in starts:
            while end > settled and kept[end - settled - 1] < 0:
                at = end - settled - 1
                kept[at], end = last[end - 1], begins[end - 1]
                kept_begins[at] = end - settled
        key = before, open_bytes[settled:], tuple(kept)
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            places = tuple(kept_begins), tuple([start - settled for start in starts])
            self.places.append(self.shared.setdefault(places, places))
        self.steps[state << 8 | byte] = number, emitted
        return number, emitted

    def _back(self, end: int, last: tuple[int, ...], begins: tuple[int, ...]) -> tuple[int, ...]:
        """The tokens of the prefix that ends there."""
        tokens = []
        while end > 0:
            tokens.append(last[end - 1])
            end = begins[end - 1]
        return tuple(tokens[::-1])

    def encode(self, word: bytes) -> list[int]:
        if len(self.states) > REMEMBERED:
            self._restart()
        state, tokens, steps = 0, [], self.steps
        for byte in word:
            state, emitted = steps.get(state << 8 | byte) or self._step(state, byte)
            if emitted:
                tokens += emitted
        last = self.states[state][2]
        tokens += self._back(len(last), last, self.places[state][0])
        return tokens


class Utf8Stream:
    """Text from bytes that arrive in pieces cut anywhere. An incomplete
    character waits for its other bytes; a broken one becomes U+FFFD."""

    def __init__(self) -> None:
        self.rest = b""

    def feed(self, piece: bytes) -> str:
        piece = self.rest + piece
        cut = len(piece)
        for back in range(1, min(3, cut) + 1):
            byte = piece[-back]
            if byte >= 0xC0:
                needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                cut -= back if needed > back else 0
                break
            if byte < 0x80:
                break
        self.rest = piece[cut:]
        return piece[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.rest = self.rest, b""
        return rest.decode("utf-8", "replace")


class Tokenizer:
    """Whole texts to ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT) -> None:
        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.token_bytes = [self.transducer.bytes_of.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.recurring = RecurringParts(lambda parts: map(self._encode_part, parts), cut=pattern == SPLIT)

    def _encode_part(self, part: str) -> list[int]:
        return [i for word in self.split(part) for i in self.transducer.encode(word.encode())]

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """The ids of each text of a batch."""
        return self.recurring.ids(batch)

    def decode(self, ids: Iterable[int], piece: int = 4096) -> Iterator[str]:
        """The text of the ids, in pieces."""
        stream, ids, lookup = Utf8Stream(), list(ids), self.token_bytes.__getitem__
        for start in range(0, len(ids), piece):
            yield stream.feed(b"".join(map(lookup, ids[start : start + piece])))
        yield stream.close()


@functools.lru_cache(1)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per worker, whose states later tasks reuse."""
    return Tokenizer(read_ranks(path))


def encode(text_col: str | Column, ranks_path: str) -> Column:
    """The ids (array of int) of each whole text; none for null and empty.
    The rank file must lie at the same path on every worker."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(ranks_path)
        for column in batches:
            rows = [ids.astype(np.int32) for part in text_batches(column) for ids in own.encode(part)]
            yield pa.array(rows, pa.list_(pa.int32()))

    return ids(text_col)


def decode(ids_col: str | Column, ranks_path: str) -> Column:
    """The text of each row's ids; empty for null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(ranks_path)
        for column in batches:
            yield pa.array(["".join(own.decode(ids.as_py() or ())) for ids in column], pa.string())

    return text(ids_col)


def digests(text_col: str | Column, ranks_path: str) -> Column:
    """A struct (n_tokens, ids_sha256, decoded_sha256) for each whole text:
    encoded, then decoded from the ids, without keeping either."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(ranks_path)
        numbers = [str(i) for i in range(len(own.token_bytes))].__getitem__
        for column in batches:
            counts, encoded, decoded = [], [], []
            for ids in (ids.tolist() for part in text_batches(column) for ids in own.encode(part)):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(numbers, ids)).encode()).hexdigest())
                digest = hashlib.sha256()
                for piece in own.decode(ids):
                    digest.update(piece.encode())
                decoded.append(digest.hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digest(text_col)


def tokenize(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) for each row."""
    rows = documents.select(F.col(id_col), digests(text_col, ranks_path).alias("found"))
    return rows.select(id_col, "found.*")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document under the multilingual
    vocabulary in the folder that TOKENIZER_DIR names. One row per input row;
    null is encoded as the empty text."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokenize(table(spark, tables_dir, "documents"), ranks_path)
