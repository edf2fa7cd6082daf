"""Token ids in compact binary files, in the order of the documents.

A file ranks its ids by frequency and stores ranks instead of ids, the common
ones in one byte. Control bytes, four ranks each, say how many bytes a rank
takes; they lie apart from the data, so that numpy decodes a whole file with
table lookups instead of following it byte by byte.

Layout, little-endian: ``TOKR``, then the number of documents, of distinct ids
and of ids (8 bytes each); the distinct ids by rank and the documents' lengths
(4 bytes each); the control bytes; the data bytes.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genrecast.llm.common import RecurringParts, table, text_batches
from genrecast.llm.files import read_part, write_new
from genrecast.session import work_dir

MAGIC = b"TOKR"
#: Ids after which a task begins another file.
IDS_PER_FILE = 2_000_000
#: Words that the tokenizer encodes as one text.
PARTS_TOGETHER = 500
#: The lengths, in bytes, that a control byte gives to its four ranks.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(documents: list[np.ndarray]) -> bytes:
    """A file's content from the ids of its documents."""
    sizes = np.array([len(d) for d in documents], "<u4")
    ids = np.concatenate([*documents, np.zeros(0, np.uint32)]).astype(np.uint32)
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranked] = np.arange(len(ranked))
    ranks = rank_of[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.append(lengths - 1, np.zeros(-len(ranks) % 4, np.uint8)).astype(np.uint8).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    head = np.array([len(documents), len(ranked), len(ids)], "<u8")
    return b"".join([MAGIC, head.tobytes(), ranked.astype("<u4").tobytes(), sizes.tobytes(), control.tobytes(), data.tobytes()])


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all documents, length of each) of a file's content."""
    if content[:4] != MAGIC:
        raise ValueError("not a token file")
    documents, distinct, total = (int(n) for n in np.frombuffer(content, "<u8", 3, 4))
    at = 28
    ranked = np.frombuffer(content, "<u4", distinct, at)
    sizes = np.frombuffer(content, "<u4", documents, at := at + 4 * distinct)
    control = np.frombuffer(content, np.uint8, -(-total // 4), at := at + 4 * documents)
    data = np.frombuffer(content, np.uint8, offset=at + len(control))
    lengths = _LENGTHS[control].reshape(-1)[:total]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype(np.uint32) if total else np.zeros(0, np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(lengths > byte)
        if not len(longer):
            break
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranked[ranks].astype("<u4"), sizes


@functools.lru_cache(1)
def encoder(path: str) -> RecurringParts:
    """A tokenizer file of the tokenizers library; one per worker, whose words
    later tasks reuse. Strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    splits = settings.get("pre_tokenizer") or {}
    by_words = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")

    cut = by_words and not settings.get("normalizer")

    def encode(parts: list[str]) -> Iterator[list[int]]:
        return (found.ids for found in own.encode_batch_fast(parts, add_special_tokens=False))

    return RecurringParts(functools.partial(encode_together, encode, token_sizes(own)) if cut else encode, cut)


def token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes of each id's token; byte-level vocabularies write one character a byte."""
    tokens = tokenizer.get_vocab()
    sizes = np.zeros(max(tokens.values(), default=-1) + 1, np.int64)
    sizes[list(tokens.values())] = list(map(len, tokens))
    return sizes


def encode_together(
    encode: Callable[[list[str]], Iterable[list[int]]], sizes: np.ndarray, parts: list[str]
) -> Iterator[bytes | list[int]]:
    """The ids of each part, with many parts in one call of the tokenizer.

    A part that begins with a single space and ends in a word is encoded alike
    whatever follows, so such parts can be joined; the tokens' sizes tell where
    each one ends. Other parts are encoded one by one.
    """
    found: dict[str, bytes | list[int]] = {}
    joinable = [p for p in parts if len(p) > 1 and p[0] == " " and not p[1].isspace() and not p[-1].isspace()]
    groups = [joinable[i : i + PARTS_TOGETHER] for i in range(0, len(joinable), PARTS_TOGETHER)]
    for group, ids in zip(groups, encode(["".join(group) for group in groups])):
        row = np.array(ids, "<u4")
        content = row.tobytes()
        token_ends = np.cumsum(sizes[row])
        part_ends = np.cumsum([len(p.encode()) for p in group])
        cuts = np.searchsorted(token_ends, part_ends) + 1
        if cuts[-1] == len(row) and np.array_equal(token_ends[cuts - 1], part_ends):
            ends = (4 * cuts).tolist()
            found.update(zip(group, map(content.__getitem__, map(slice, [0, *ends], ends))))
    alone = [p for p in parts if p not in found]
    found.update(zip(alone, encode(alone)))
    return map(found.__getitem__, parts)


def write_tokens(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int | None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id`` if given, in
    ascending order of the id column (nulls first, repeated ids in any order).

    Returns the list of files: (file, first_token, ids, documents), where
    ``first_token`` is the number of token ids in all earlier files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids, rows, size, number = encoder(tokenizer_path), [], [], 0, 0
        task = None

        def flush() -> pa.RecordBatch:
            name = write_new(folder, ".tok", pack(rows))
            return pa.RecordBatch.from_pylist([{
                "task": task, "number": number, "file": name, "ids": ids, "tokens": size,
            }])

        for batch in batches:
            keys, column = batch.column(0), batch.column(1)
            task = batch.column(2)[0].as_py() if len(batch) else task
            start = 0
            for part in text_batches(column):
                for encoded in own.ids(part):
                    rows.append(encoded if end_id is None else np.append(encoded, np.uint32(end_id)))
                    size += len(rows[-1])
                ids += keys.slice(start, len(part)).to_pylist()
                start += len(part)
                if size >= IDS_PER_FILE:
                    yield flush()
                    ids, rows, size, number = [], [], 0, number + 1
        if rows:
            yield flush()

    kind = documents.schema[id_col].dataType.simpleString()
    ordered = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id").withColumn("task", F.spark_partition_id().cast("long"))
    files = ordered.mapInArrow(write, f"task long, number long, file string, ids array<{kind}>, tokens long")
    files = files.checkpoint()
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per file; the ids stay where they are.
    starts = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first_token"))
    return files.join(starts, "file").select("file", "first_token", "ids")


def read_checksums(files: DataFrame, folder: str) -> DataFrame:
    """Read files back: (id, start, n_tokens, ids_crc32) of each document."""
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                name, first = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                ids, sizes = unpack(read_part(folder, name))
                ends = np.cumsum(sizes, dtype=np.int64)
                content = memoryview(ids.tobytes())
                sums = [zlib.crc32(content[4 * (end - size) : 4 * end]) for end, size in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2)[row].values, pa.array(first + ends - sizes), pa.array(sizes.astype(np.int64)), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    # The list of files is tiny, but reading them isn't: each gets a task.
    files = files.repartition(max(1, files.count()))
    return files.mapInArrow(read, f"id {kind}, start long, n_tokens long, ids_crc32 long")


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and report what the files hold:
    (doc_id, start, n_tokens, ids_crc32), one row per input row.

    Uses the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names
    and ends every document with id 2; a null text has only that id. The files
    stay in a new folder under the session's checkpoint folder.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "tokens")
    files = write_tokens(table(spark, tables_dir, "documents"), path, folder, end_id=2)
    return read_checksums(files, folder).withColumnRenamed("id", "doc_id")
