"""Benchmark decontamination by winnowing, in DataFrame functions only.

Of every 6 consecutive 5-word hashes of a text, the smallest is kept as a
fingerprint. Any 10 words that a document shares with a benchmark item contain
6 such hashes, so both keep the same one: no shared passage of 10 words or
more is missed. Fingerprints in common are then extended word by word to see
whether they belong to a whole window of 10 words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import let, part_of, split_words, table

#: Words of a window, and of a hash.
WINDOW, GRAM = 10, 5
#: Benchmark windows that are compared with all documents at a time; a larger
#: benchmark takes several passes. This bounds what is broadcast.
WINDOWS_AT_ONCE = 1_000_000
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters;
    none for null. Only texts with other than ASCII characters need the slow
    way to lower-case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return split_words(lower, NOT_WORDS)


def over_windows(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each ``width`` consecutive values; none in shorter arrays.

    Spans double in length from step to step, and the last step overlaps, so
    this takes few passes over the array instead of ``width`` reads per place.
    """

    def widen(spans: Column, span: int) -> Column:
        if span == width:
            return spans
        step = min(span, width - span)
        # The end has incomplete spans, which are cut off below.
        longer = F.zip_with(spans, F.slice(spans, step + 1, F.size(spans)), combine)
        return let(longer, lambda found: widen(found, span + step))

    return let(values, lambda own: F.slice(widen(own, 1), 1, F.greatest(F.lit(0), F.size(own) - width + 1)))


def gram_hashes(words: Column, length: int = GRAM) -> Column:
    """The hash of each run of ``length`` words; none in shorter texts."""
    return over_windows(F.transform(words, lambda word: F.xxhash64(word)), length, lambda a, b: F.xxhash64(a, b))


def fingerprints(hashes: Column) -> Column:
    """The distinct smallest hashes of all windows."""
    return F.array_distinct(over_windows(hashes, WINDOW - GRAM + 1, lambda a, b: F.least(a, b)))


def places(hashes: Column, wanted: Column) -> Column:
    """The positions at which a hash stands."""
    return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.get(hashes, i) == wanted)


def fingerprint_places(hashes: Column) -> Column:
    """The positions whose hash is the smallest of some window.

    No window that contains a position has a smallest hash above that position's
    own, so the greatest of those tells whether one of them is equal.
    """
    windows = WINDOW - GRAM + 1
    least = over_windows(hashes, windows, lambda a, b: F.least(a, b))
    beyond = F.array_repeat(F.lit(-(1 << 63)), windows - 1)
    return let(
        over_windows(F.concat(beyond, least, beyond), windows, lambda a, b: F.greatest(a, b)),
        lambda highest: F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.get(highest, i) == F.get(hashes, i)),
    )


def prints_of(words: Column, short_lengths: list[int]) -> Column:
    """All that may match an item: (hash, length, place, first, context).

    ``context`` has the few words around a fingerprint that can lie in a window
    with it, from word ``first`` on. So a row for each fingerprint stays small,
    however long its text is. For items of fewer than 10 words there is an entry at
    every word.
    """

    def entry(hash_: Column, length: int, place: Column, first: Column, size: Column) -> Column:
        return F.struct(
            hash_.alias("hash"), F.lit(length).alias("length"), place.alias("place"), first.alias("first"),
            part_of(words, first, size).alias("context"),
        )

    def long_prints(hashes: Column) -> Column:
        first = lambda i: F.greatest(F.lit(0), i - (WINDOW - GRAM))
        found = F.transform(fingerprint_places(hashes), lambda i: entry(F.get(hashes, i), WINDOW, i, first(i), i - first(i) + WINDOW))
        return F.when(F.size(words) >= WINDOW, found).otherwise(F.slice(found, 1, 0))

    prints = [let(gram_hashes(words), long_prints)]
    for length in short_lengths:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
        prints.append(F.transform(starts, lambda i: entry(F.xxhash64(F.array_join(part_of(words, i, F.lit(length)), " ")), length, i, i, F.lit(length))))
    return F.concat(*prints)


def windows_of(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """A row per fingerprint of each item: (hash, item_id, length, at, near).

    ``near`` has the words of all windows that contain the fingerprint, which
    starts at its word ``at``. An item of fewer than 10 words is one window of
    that length and its own fingerprint. Items without words give none.
    """
    items = benchmark.select(
        F.col(id_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words")
    )
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.lit(WINDOW), F.size("words")))
    hashes = F.when(F.col("length") < WINDOW, F.array(F.xxhash64(F.array_join("words", " ")))).otherwise(gram_hashes(F.col("words")))
    items = items.withColumn("hashes", hashes)
    chosen = F.when(F.col("length") < WINDOW, F.col("hashes")).otherwise(fingerprints(F.col("hashes")))
    items = items.select("*", F.explode(chosen).alias("hash"))
    items = items.select("item_id", "words", "length", "hash", F.explode(places(F.col("hashes"), F.col("hash"))).alias("place"))
    reach = F.when(F.col("length") < WINDOW, 0).otherwise(WINDOW - GRAM)
    start = F.greatest(F.lit(0), F.col("place") - reach)
    return items.select(
        "hash", "item_id", "length", (F.col("place") - start).alias("at"),
        F.slice("words", start + 1, F.col("place") - start + F.when(reach == 0, F.col("length")).otherwise(WINDOW)).alias("near"),
    ).distinct()


def _hits(texts: DataFrame, windows: DataFrame, short_lengths: list[int]) -> DataFrame:
    """(key, n_words) of each text once, and (key, item_id, starts, length)
    for each fingerprint in a window that a text shares with an item."""
    # The words stay behind before the rows are made, so that none carries them.
    prints = F.concat(F.array(F.lit(None)), prints_of(F.col("words"), short_lengths))
    marked = texts.select("key", F.size("words").alias("size"), prints.alias("prints"))
    marked = marked.select("key", "size", F.explode_outer("prints").alias("own"))
    # windows is at most WINDOWS_AT_ONCE short rows.
    same = (F.col("own.hash") == F.col("hash")) & (F.col("own.length") == F.col("length"))
    found = marked.join(F.broadcast(windows), same, "left")
    is_text = F.col("own").isNull()
    # Word s of the item's words would be this word of the text.
    start = F.col("own.place") - F.col("at")
    shift = start - F.col("own.first")

    def shared(s: Column) -> Column:
        own = F.slice("own.context", F.greatest(F.lit(0), shift + s) + 1, F.col("length"))
        return (shift + s >= 0) & (own == F.slice("near", s + 1, F.col("length")))

    offsets = F.sequence(F.lit(0), F.size("near") - F.col("length"))
    rows = found.where(is_text | F.col("near").isNotNull()).select(
        "key", F.when(is_text, F.col("size")).alias("n_words"), "item_id", "length",
        F.when(~is_text, F.transform(F.filter(offsets, shared), lambda s: start + s)).alias("starts"),
    )
    return rows.where(is_text_row() | (F.size("starts") > 0))


def is_text_row() -> Column:
    return F.col("n_words").isNotNull()


def find_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each document shares with the benchmark: (id, n_words, items, hits).

    ``items`` has the sorted ids, as text, of the items with a window in the
    document, ``hits`` the positions of the document's words in such windows.
    An item without id gives hits but isn't in ``items``.
    A null text has no words. Rows that repeat an id with the same text give
    equal rows.
    """
    windows = windows_of(benchmark).persist()
    short_lengths = sorted(r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    passes = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    texts = documents.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")).alias("key"), words_of(F.col(text_col)).alias("words"))
    parts = []
    for number in range(passes):
        part = _hits(texts, windows.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), short_lengths)
        parts.append(part if number == 0 else part.where(~is_text_row()))
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1)))
    rows = reduce(DataFrame.unionAll, parts).select("key", "n_words", "item_id", F.array_distinct(covered).alias("hits"))
    found = rows.groupBy("key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("n_words").alias("copies"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
    )
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return found.select(F.col("key.id").alias(id_col), "n_words", "items", "hits", copies.alias("copy")).drop("copy")


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document overlaps with the benchmark: (doc_id, n_words,
    n_hit, n_items, items_sha256, contaminated), one row per input row."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
