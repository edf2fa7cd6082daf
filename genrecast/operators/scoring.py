"""Scoring text with a genre model and shaping the results.

Scoring is row-local: status, stems, hashed counts and the forward pass all
run inside the same map stage, so batch tables and streams score alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.stemming import with_stems
from genrecast.operators.features import hash_term_counts
from genrecast.operators.network import GenreModel, argmax_index, percent_text, score_features
from genrecast.vocabulary import ENGLISH_STOP_WORDS


def text_status(text_col: str, filtered_col: str) -> Column:
    """invalid (null text), blank (nothing visible), no_tokens (no kept
    token, hence no stem) or ok."""
    text = F.col(text_col)
    return (
        F.when(text.isNull(), "invalid")
        .when(~T.has_visible_text(text), "blank")
        .when(F.size(filtered_col) == 0, "no_tokens")
        .otherwise("ok")
    )


def with_status_and_stems(
    df: DataFrame, text_col: str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS, status_col: str = "status", stems_col: str = "stems"
) -> DataFrame:
    """Replace the text column by its ``status`` and its stems, null unless the
    status is ok."""
    out = df.withColumn("__filtered", T.filtered_tokens(text_col, stop_words)).withColumn(
        status_col, text_status(text_col, "__filtered")
    )
    out = out.withColumn("__to_stem", F.when(F.col(status_col) == "ok", F.col("__filtered"))).drop("__filtered")
    return with_stems(out.drop(text_col), "__to_stem", stems_col).drop("__to_stem")


def score_stems(df: DataFrame, stems_col: str, model: GenreModel, probability_col: str = "probability", prediction_col: str = "prediction") -> DataFrame:
    """Add the model's probabilities and predicted class for lists of stems."""
    out = hash_term_counts(df, stems_col, model.num_features, "__idx", "__val")
    return score_features(out, model, "__idx", "__val", probability_col, prediction_col).drop("__idx", "__val")


def score_text(df: DataFrame, text_col: str, model: GenreModel, status_col: str = "status") -> DataFrame:
    """Replace the text column by ``status``, ``probability`` and
    ``prediction``.

    Only rows with status ok are stemmed and scored; the others get null
    probability and prediction. The text chain runs once (see
    :func:`genrecast.functions.stemming.with_stems`), so filtering the result
    on status or label is cheap.
    """
    out = with_status_and_stems(df, text_col, model.stop_words, status_col, "__stems")
    return score_stems(out, "__stems", model).drop("__stems")


def with_top_class(df: DataFrame, model: GenreModel, probability_col: str = "probability") -> DataFrame:
    """Add ``top_index``, ``top_class`` and ``top_probability``; ties go to
    the lowest class index. Null probabilities give nulls."""
    p = F.col(probability_col)
    return (
        df.withColumn("top_index", argmax_index(p))
        .withColumn("top_class", T.label_name("top_index", model.labels))
        .withColumn("top_probability", F.array_max(p))
    )


def top_text(top_class: Column | str, top_probability: Column | str) -> Column:
    """Display text such as ``rock (62.50%)``."""
    c = F.col(top_class) if isinstance(top_class, str) else top_class
    p = F.col(top_probability) if isinstance(top_probability, str) else top_probability
    return F.concat(c, F.lit(" ("), percent_text(p, 2), F.lit(")"))


def class_probabilities(df: DataFrame, keys: list[str], model: GenreModel, probability_col: str = "probability") -> DataFrame:
    """One row per (row, class): class index, name, probability and a
    one-decimal percentage label."""
    names = F.array(*[F.lit(x) for x in model.labels])
    exploded = df.select(*keys, F.posexplode(probability_col).alias("class_index", "probability"))
    return exploded.select(
        *keys,
        F.col("class_index").cast("int").alias("class_index"),
        F.element_at(names, F.col("class_index").cast("int") + 1).alias("class_name"),
        "probability",
        percent_text(F.col("probability"), 1).alias("percent"),
    )


def accuracy(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: n_rows, n_correct and their ratio (null when no rows)."""
    correct = F.coalesce((F.col(prediction_col) == F.col(label_col).cast("double")).cast("int"), F.lit(0))
    agg = predictions.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(correct).cast("bigint").alias("n_correct"))
    return agg.select(
        "n_rows",
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.when(F.col("n_rows") > 0, F.coalesce("n_correct", F.lit(0)) / F.col("n_rows")).alias("accuracy"),
    )


def predict(model, df: DataFrame, text_col: str | None = None) -> DataFrame:
    """Add ``probability`` and ``prediction`` to feature rows, or to raw text
    when ``text_col`` is given (then also ``status``). ``model`` is a
    :class:`GenreModel` or a fitted Spark ML model, whose own ``transform``
    is used."""
    if not isinstance(model, GenreModel):
        return model.transform(df)
    if text_col is not None:
        return score_text(df, text_col, model)
    return score_features(df, model)
