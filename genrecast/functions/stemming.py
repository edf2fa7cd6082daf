"""Stemming of token arrays as a vectorised Arrow UDF.

Each Arrow batch is flattened, dictionary-encoded, and only its distinct
words go through the Porter2 helper; a bounded per-worker cache carries
stems across batches. Lists are rebuilt from the original offsets, so order,
length, repeats and nulls are preserved and no shuffle is involved.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from genrecast.functions.porter2 import stem

_CACHE_LIMIT = 500_000
_cache: dict[str, str] = {}


def _stem_cached(word: str) -> str:
    out = _cache.get(word)
    if out is None:
        if len(_cache) >= _CACHE_LIMIT:
            _cache.clear()
        out = stem(word)
        _cache[word] = out
    return out


def stem_list_array(arr: pa.Array) -> pa.Array:
    """Stem every element of an Arrow list<string> array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if isinstance(arr.type, pa.LargeListType):
        arr = arr.cast(pa.list_(pa.large_string()))
    flat = arr.flatten()
    if len(flat) == 0:
        return arr
    encoded = pc.dictionary_encode(flat)
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    words = encoded.dictionary.to_pylist()
    stems = pa.array([None if w is None else _stem_cached(w) for w in words], type=flat.type)
    new_values = pc.take(stems, encoded.indices)
    offsets = pc.subtract(arr.offsets, arr.offsets[0])
    list_type = type(arr)
    return list_type.from_arrays(offsets, new_values, mask=arr.is_null())


@F.arrow_udf(ArrayType(StringType()))
def _stem_tokens_udf(tokens: pa.Array) -> pa.Array:
    return stem_list_array(tokens)


def stem_tokens(c: Column | str) -> Column:
    """Replace each token of an ``array<string>`` column by its Porter2 stem.

    Same length and order; null lists stay null.
    """
    return _stem_tokens_udf(F.col(c) if isinstance(c, str) else c)


@F.arrow_udf(StringType())
def _stem_word_udf(words: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(words)
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    stems = pa.array(
        [None if w is None else _stem_cached(w) for w in encoded.dictionary.to_pylist()],
        type=pa.string(),
    )
    return pc.take(stems, encoded.indices).cast(pa.string())


def stem_word(c: Column | str) -> Column:
    """Porter2 stem of a single-token string column (null stays null)."""
    return _stem_word_udf(F.col(c) if isinstance(c, str) else c)


def with_stems(df: DataFrame, tokens_col: str, out_col: str = "stems") -> DataFrame:
    """Add ``out_col``, the stems of the ``array<string>`` column ``tokens_col``.

    Runs as ``mapInArrow``: a plan node that filters cannot be pushed
    through, so the columns below it (the whole text chain) are computed
    once, and filters written after it apply to the stored stems instead of
    re-running the stemmer. Keep the frame narrow: every column crosses to
    Python and back.
    """
    position = df.columns.index(tokens_col)
    schema = StructType(df.schema.fields + [StructField(out_col, ArrayType(StringType()))])
    names = df.columns + [out_col]

    def stem_batches(batches):
        for batch in batches:
            stems = stem_list_array(batch.column(position))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [stems], names=names)

    return df.mapInArrow(stem_batches, schema)
