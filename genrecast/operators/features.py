"""Stems and hashed term-count features.

The default feature path is row-local: text -> clean -> tokens -> stop words
-> stems -> hashed counts. It needs no shuffle, so featurising and scoring
run unchanged on batch tables and streams.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.functions.stemming import with_stems as stem_frame
from genrecast.functions.text import filtered_tokens

DEFAULT_WIDTH = 5000


def with_stems(
    df: DataFrame,
    text_col: str,
    out_col: str = "stems",
    filtered_col: str | None = None,
    keep_text: bool = False,
) -> DataFrame:
    """Add the Porter2 stems of the kept tokens of ``text_col``.

    The text chain runs once, below the stemming step; filters written after
    this call never re-run it. The raw text is dropped unless ``keep_text``
    (it would otherwise cross to Python and back for nothing). With
    ``filtered_col`` the kept, unstemmed token list is kept as well.
    """
    kept = filtered_col or "__filtered"
    out = df.withColumn(kept, filtered_tokens(text_col))
    if not keep_text:
        out = out.drop(text_col)
    out = stem_frame(out, kept, out_col)
    return out if filtered_col else out.drop(kept)


def hash_term_counts(
    df: DataFrame,
    terms_col: str,
    num_features: int = DEFAULT_WIDTH,
    indices_col: str = "indices",
    values_col: str = "values",
    vector_col: str | None = None,
) -> DataFrame:
    """Raw term counts per hash bucket (MurmurHash3 x86-32, seed 42).

    Colliding terms add up; there is no weighting. Null term lists give null
    indices and values. ``vector_col`` also keeps the sparse ML vector, the
    input Spark ML estimators expect.
    """
    tmp = vector_col or "__tf_vector"
    null_terms = F.col(terms_col).isNull()
    safe = df.withColumn("__tf_terms", F.coalesce(F.col(terms_col), F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="__tf_terms", outputCol=tmp, numFeatures=num_features).transform(safe)
    raw = F.unwrap_udt(F.col(tmp))
    out = (
        hashed.withColumn(indices_col, F.when(~null_terms, raw.getField("indices")))
        .withColumn(values_col, F.when(~null_terms, raw.getField("values")))
        .drop("__tf_terms")
    )
    if vector_col is None:
        out = out.drop(tmp)
    return out


def bucket_of(df: DataFrame, term_col: str, num_features: int, out_col: str = "bucket") -> DataFrame:
    """The hash bucket of a single term column, as HashingTF assigns it."""
    tmp = df.withColumn("__bucket_terms", F.array(F.col(term_col)))
    tmp = hash_term_counts(tmp, "__bucket_terms", num_features, "__bucket_idx", "__bucket_val")
    return tmp.withColumn(out_col, F.col("__bucket_idx").getItem(0)).drop(
        "__bucket_terms", "__bucket_idx", "__bucket_val"
    )


def featurize(
    df: DataFrame,
    text_col: str,
    num_features: int = DEFAULT_WIDTH,
    vector_col: str | None = None,
) -> DataFrame:
    """Raw text to stems and sparse term counts (``indices``, ``values``).

    Rows keep all their columns; ``stems`` is added alongside.
    """
    return hash_term_counts(with_stems(df, text_col), "stems", num_features, vector_col=vector_col)


def sparse_entries(indices: Column | str, values: Column | str) -> Column:
    """Pairs of (bucket, count) of a sparse vector, ready to explode."""
    idx = F.col(indices) if isinstance(indices, str) else indices
    val = F.col(values) if isinstance(values, str) else values
    return F.arrays_zip(idx.alias("bucket"), val.alias("count"))
