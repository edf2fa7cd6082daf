"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in at most k bits agree on at least two of k + 2
blocks of bits, so each goes to one bucket per pair of blocks and close ones
always meet. Within a bucket, fingerprints are sorted by Gray rank, which puts
similar ones side by side. Neighbours share a parent node that holds the bits
common to all of them. A search adds up differences on its way down and leaves
a whole group as soon as they exceed k, or once it is known to be linked.

Exact copies are one fingerprint throughout, and a bucket reports how its
fingerprints hang together instead of listing pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import table, texts
from genrecast.session import checkpoint_root

#: Children of an index node; fingerprints searched for at a time.
FANOUT, QUERIES = 8, 20_000
#: Shingles whose bits are counted at a time.
SHINGLES = 1 << 16
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, words_per_shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: a bit is set if more than half of the
    shingles' XXH64 hashes have it. A to Z count as lower case. A shorter text
    is one shingle; without words the fingerprint is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(words_per_shingle, len(words))
    starts = (ends - sizes)[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES):
        spans = zip(starts[at : at + SHINGLES], ends[at : at + SHINGLES])
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text_col: str | Column, words_per_shingle: int = 4) -> Column:
    """The fingerprint of each whole text as a (signed) long; 0 for null."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint(text, words_per_shingle) for text in texts(column)], np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(text_col)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each number in the Gray code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that links lead to."""
    label = np.arange(size)
    while True:
        left, right = label[a], label[b]
        open_links = left != right
        if not open_links.any():
            return label
        a, b, left, right = a[open_links], b[open_links], left[open_links], right[open_links]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while (label != (further := label[label])).any():
            label = further


def link_buckets(bucket: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(value, smallest value it is connected with) for the values linked to
    others of their bucket; each value stands once in a bucket."""
    order = np.lexsort((gray_rank(values), bucket))
    bucket, values = bucket[order], values[order]
    size = len(values)
    near = (bucket[1:] == bucket[:-1]) & (np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    links_a, links_b = [np.flatnonzero(near)], [np.flatnonzero(near) + 1]
    label = components(size, links_a[0], links_b[0])

    # Levels of the index, from the fingerprints up to one node per bucket.
    # first and last are a node's children; low and high its labels' range.
    level = {"bucket": bucket, "pattern": values, "mask": np.full(size, ALL_BITS), "low": label, "high": label, "end": np.arange(1, size + 1)}
    levels = [level]
    while size and (level["bucket"][1:] == level["bucket"][:-1]).any():
        own = level["bucket"]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        within = np.arange(len(own)) - np.repeat(heads, np.diff(np.append(heads, len(own))))
        first = np.flatnonzero(within % FANOUT == 0)
        last = np.append(first[1:], len(own))
        pattern = np.repeat(level["pattern"][first], last - first)
        mask = np.bitwise_and.reduceat(level["mask"] & ~(level["pattern"] ^ pattern), first)
        level = {
            "bucket": own[first], "pattern": level["pattern"][first] & mask, "mask": mask, "first": first, "last": last,
            "low": np.minimum.reduceat(level["low"], first), "high": np.maximum.reduceat(level["high"], first),
            "end": level["end"][last - 1],
        }
        levels.append(level)

    top = levels[-1]
    of_bucket = np.searchsorted(top["bucket"], bucket)
    for start in range(0, size, QUERIES):
        query = np.arange(start, min(start + QUERIES, size))
        node = of_bucket[query]
        differ = np.bitwise_count((values[query] ^ top["pattern"][node]) & top["mask"][node])
        for above, below in zip(levels[:0:-1], levels[-2::-1]):
            linked = (above["low"][node] == label[query]) & (above["high"][node] == label[query])
            keep = (differ <= max_bits) & ~linked & (above["end"][node] > query + 1)
            query, node, differ = query[keep], node[keep], differ[keep]
            children = above["last"][node] - above["first"][node]
            child = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
            child += np.repeat(above["first"][node], children)
            query, parent = np.repeat(query, children), np.repeat(node, children)
            fresh = below["mask"][child] & ~above["mask"][parent]
            differ = np.repeat(differ, children) + np.bitwise_count((values[query] ^ below["pattern"][child]) & fresh)
            node = child
        found = (differ <= max_bits) & (node > query) if len(levels) > 1 else np.zeros(len(query), bool)
        links_a.append(query[found])
        links_b.append(node[found])
    label = components(size, np.concatenate(links_a), np.concatenate(links_b))
    # The smallest value of each component represents it.
    by_value = np.lexsort((values, label))
    heads = np.flatnonzero(np.append(True, np.diff(label[by_value]) != 0)) if size else np.zeros(0, np.int64)
    least = np.repeat(values[by_value[heads]], np.diff(np.append(heads, size)))
    other = values[by_value] != least
    return values[by_value][other], least[other]


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of
    each other, from a DataFrame of distinct fingerprints ``a``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    masks = [np.uint64(x | y).astype(np.int64).item() for x, y in itertools.combinations(blocks, 2)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not columns:
            return
        pair, values = (np.concatenate(c) for c in zip(*columns))
        values = values.view(np.uint64)
        for number in np.unique(pair):
            own = values[pair == number]
            a, b = link_buckets(own & np.int64(masks[number]).view(np.uint64), own, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(m).alias("mask")) for i, m in enumerate(masks)]))
    placed = distinct.select("a", pairs.alias("p")).select(F.col("p.pair").alias("pair"), F.col("a"), F.col("a").bitwiseAND(F.col("p.mask")).alias("bucket"))
    return placed.repartition("pair", "bucket").select("pair", "a").mapInArrow(link, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """(a, b): for each linked node the smallest node of its component, which
    itself is left out. Each round hangs the neighbours of a node under the
    smallest one, first the larger and then the smaller neighbours; rounds
    are written to the checkpoint folder. So are the smallest neighbours, as
    Spark splits the neighbours of one node over tasks only when the other side
    of the join is a stored table."""

    def smallest(rows: DataFrame, value: Column) -> DataFrame:
        return rows.groupBy("a").agg(value.alias("m")).checkpoint()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = state(links)
    while before[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both, F.least("a", F.min("b")))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = smallest(links, F.min("b"))
        smaller = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    return links


def group_near_duplicates(
    documents: DataFrame, max_bits: int = 4, words_per_shingle: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for each row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links lead to. Texts
    without words have fingerprint 0 and are linked like any other. Null ids
    never name a component.
    """
    checkpoint_root(documents.sparkSession)
    own = documents.select(F.col(id_col).alias("id"), fingerprints(text_col, words_per_shingle).alias("a")).checkpoint()
    distinct = own.groupBy("a").agg(F.min("id").alias("least"))
    links = connect(link_fingerprints(distinct.select("a"), max_bits))
    placed = distinct.join(links, "a", "left").select("a", "least", F.coalesce("b", "a").alias("b"))
    # Stored tables, so that Spark can split large groups and frequent texts.
    names = placed.groupBy("b").agg(F.min("least").alias("component_id")).checkpoint()
    named = placed.join(names, "b").select("a", "component_id").checkpoint()
    return own.join(named, "a").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("a"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, one row per input row."""
    return group_near_duplicates(table(spark, tables_dir, "documents"))
