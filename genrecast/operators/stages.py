"""Spark ML pipeline stages for the text steps.

Each stage wraps the same column or DataFrame operator the jobs use, so a
``Pipeline`` of these stages, Spark's ``HashingTF`` and
``MultilayerPerceptronClassifier`` featurizes and scores exactly like the
jobs do. Every stage is saved and loaded with its parameters by Spark ML's
default params writer and reader, on its own or inside a ``PipelineModel``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.stemming import with_stems
from genrecast.operators import ids, tokens
from genrecast.vocabulary import ENGLISH_STOP_WORDS, GENRES


class _ColumnStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol: str | None = None, outputCol: str | None = None):
        return self._set(**self._input_kwargs)


class LyricsCleaner(_ColumnStage):
    """Trim spaces, delete punctuation and non-ASCII, squeeze whitespace."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), T.clean_text(self.getInputCol()))


class LyricsTokenizer(_ColumnStage):
    """Lower-case and split cleaned text at each ASCII whitespace character."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), T.tokenize(self.getInputCol()))


class StopWordFilter(_ColumnStage):
    """Drop stop words (hashed set lookup); order and repeats stay. The words,
    English ones unless given, are saved with the stage."""

    stopWords = Param(Params._dummy(), "stopWords", "words to drop", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, stopWords: list[str] | None = None):
        given = self._input_kwargs
        super().__init__()
        self._set(**{"stopWords": list(ENGLISH_STOP_WORDS), **{k: v for k, v in given.items() if v is not None}})

    def _transform(self, df: DataFrame) -> DataFrame:
        words = self.getOrDefault(self.stopWords)
        return df.withColumn(self.getOutputCol(), T.remove_stop_words(self.getInputCol(), words))


class Porter2Stemmer(_ColumnStage):
    """Replace every token by its Porter2 stem (Arrow batches, distinct
    words stemmed once per batch)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_stems(df, self.getInputCol(), self.getOutputCol())


class RowNumberer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add an id when missing and a gap-free global row number in id order."""

    idCol = Param(Params._dummy(), "idCol", "id column, generated when missing", TypeConverters.toString)
    rowCol = Param(Params._dummy(), "rowCol", "row number column", TypeConverters.toString)

    @keyword_only
    def __init__(self, idCol: str = "id", rowCol: str = "row_number"):
        super().__init__()
        self._setDefault(idCol="id", rowCol="row_number")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        with_id = ids.ensure_id(df, self.getOrDefault(self.idCol))
        return ids.number_rows(with_id, [self.getOrDefault(self.idCol)], self.getOrDefault(self.rowCol))


class TokenExploder(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One row per token occurrence, keeping ``keys`` and the position."""

    keys = Param(Params._dummy(), "keys", "columns kept on every token row", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str | None = None, keys: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return tokens.explode_tokens(df, self.getInputCol(), self.getOrDefault(self.keys))


class SentenceJoiner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Join a token table back into one sentence per group of ``keys``."""

    keys = Param(Params._dummy(), "keys", "group columns", TypeConverters.toListString)
    tokenCol = Param(Params._dummy(), "tokenCol", "token column", TypeConverters.toString)

    @keyword_only
    def __init__(self, keys: list[str] | None = None, tokenCol: str = "token"):
        super().__init__()
        self._setDefault(tokenCol="token")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return tokens.join_tokens(df, self.getOrDefault(self.keys), self.getOrDefault(self.tokenCol))


class PassageGrouper(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Group sentences into passages of ``size`` consecutive row numbers."""

    idCol = Param(Params._dummy(), "idCol", "document id column", TypeConverters.toString)
    rowCol = Param(Params._dummy(), "rowCol", "row number column", TypeConverters.toString)
    size = Param(Params._dummy(), "size", "rows per passage, at least 1", TypeConverters.toInt)
    labelCol = Param(Params._dummy(), "labelCol", "label kept from a passage's first row", TypeConverters.toString)

    @keyword_only
    def __init__(self, idCol: str = "id", rowCol: str = "row_number", size: int = 1, labelCol: str | None = None):
        super().__init__()
        self._setDefault(idCol="id", rowCol="row_number", size=1)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return tokens.group_passages(
            df, self.getOrDefault(self.idCol), self.getOrDefault(self.rowCol), "sentence", self.getOrDefault(self.size),
            self.getOrDefault(self.labelCol) if self.isDefined(self.labelCol) else None,
        )


class ClassNamer(_ColumnStage):
    """Name the predicted class; the names are saved with the stage."""

    labels = Param(Params._dummy(), "labels", "class names in class order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "prediction", outputCol: str = "top_class", labels: list[str] | None = None):
        given = self._input_kwargs
        super().__init__()
        self._set(**{"inputCol": inputCol, "outputCol": outputCol, **{k: v for k, v in given.items() if v is not None}})

    def _transform(self, df: DataFrame) -> DataFrame:
        names = F.array(*map(F.lit, self.getOrDefault(self.labels)))
        return df.withColumn(self.getOutputCol(), F.get(names, F.col(self.getInputCol()).cast("int")))


def feature_stages(text_col: str = "lyrics", num_features: int = 5000, features_col: str = "features") -> list:
    """Row-local stages from raw text to hashed term counts."""
    return [
        LyricsCleaner(inputCol=text_col, outputCol="clean"),
        LyricsTokenizer(inputCol="clean", outputCol="words"),
        StopWordFilter(inputCol="words", outputCol="filtered"),
        Porter2Stemmer(inputCol="filtered", outputCol="stems"),
        HashingTF(inputCol="stems", outputCol=features_col, numFeatures=num_features),
    ]


def genre_pipeline(
    text_col: str = "lyrics",
    num_features: int = 5000,
    hidden=(100, 50),
    labels=GENRES,
    block_size: int = 128,
    max_iter: int = 100,
    tol: float = 1e-6,
    seed: int = 1234,
    label_col: str = "label",
) -> Pipeline:
    """Features, network and class names as one Spark ML pipeline."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol=label_col, layers=[num_features, *hidden, len(labels)],
        blockSize=block_size, maxIter=max_iter, tol=tol, seed=seed,
    )
    return Pipeline(stages=[*feature_stages(text_col, num_features), mlp, ClassNamer(labels=list(labels))])


def usable_for_fit(df: DataFrame, label_col: str = "label", text_col: str = "lyrics") -> DataFrame:
    """Rows a pipeline can be fitted on: a known label and at least one token."""
    return df.where((F.col(label_col) >= 0) & (F.size(T.filtered_tokens(text_col)) > 0)).withColumn(
        label_col, F.col(label_col).cast("double")
    )


def fit_text_classifier(
    df: DataFrame, labels=GENRES, text_col: str = "lyrics", label_col: str = "label", **params
):
    """Fit features and network as one pipeline on every usable row of
    ``df`` (known label, at least one token); returns the PipelineModel."""
    return genre_pipeline(text_col=text_col, labels=labels, label_col=label_col, **params).fit(
        usable_for_fit(df, label_col, text_col)
    )
