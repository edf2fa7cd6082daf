"""Model store: read genre models from the model tables, save and load model
folders.

The model tables hold one row per model (``mlp_models``: model_id, name,
layers, num_features, labels, block_size, max_iter, seed, saved_at) and one
row per weight (``mlp_weights``: model_id, pos, weight). A saved model folder
uses the same two tables for a single model, ``models`` and ``weights``, so a
folder and the shared tables load the same way. A folder also stores the stop
words that the model was trained without; models of tables without such a column
use the English ones. Saving again replaces the model in its folder.

Weights reach the driver only after their count, positions and values have
been checked against the declared layer sizes; the size is therefore bounded
by the model, never by the data.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.operators.network import MAX_BROADCAST_WEIGHTS, GenreModel, weight_count
from genrecast.session import newest_version, replace_output
from genrecast.vocabulary import ENGLISH_STOP_WORDS

MODEL_COLUMNS = "model_id bigint, name string, layers array<int>, num_features int, labels array<string>, block_size int, max_iter int, seed bigint, saved_at timestamp, stop_words array<string>"


def _check_and_collect(weights: DataFrame, model_id: int, expected: int, name: str) -> np.ndarray:
    w = weights.where(F.col("model_id") == F.lit(model_id)).select("pos", "weight")
    stats = w.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("pos").alias("n_pos"),
        F.min("pos").alias("lo"),
        F.max("pos").alias("hi"),
        F.sum(F.when(F.col("weight").isNull() | F.isnan("weight") | (F.abs("weight") == float("inf")), 1).otherwise(0)).alias("bad"),
    ).first()
    if stats["n_pos"] != expected or stats["lo"] != 0 or stats["hi"] != expected - 1 or stats["bad"]:
        raise ValueError(
            f"model {name}: weights incomplete or invalid "
            f"(rows {stats['n']}, positions {stats['n_pos']} of {expected}, non-finite {stats['bad']})"
        )
    # Equal (model_id, pos) rows are copies: keep one per position.
    pdf = w.dropDuplicates(["pos"]).toPandas()
    out = np.empty(expected, dtype=np.float64)
    out[pdf["pos"].to_numpy()] = pdf["weight"].to_numpy()
    return out


def load_model_from_tables(models: DataFrame, weights: DataFrame, name: str) -> GenreModel:
    """Load the model called ``name`` from model and weight tables."""
    rows = models.where(F.col("name") == F.lit(name)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model named {name!r}, found {len(rows)}")
    m = rows[0]
    layers = tuple(int(x) for x in m["layers"])
    if layers[0] != m["num_features"]:
        raise ValueError(f"model {name}: layers start with {layers[0]}, num_features is {m['num_features']}")
    expected = weight_count(layers)
    if expected > MAX_BROADCAST_WEIGHTS:
        raise ValueError(f"model {name}: {expected} weights are too many to send to every worker")
    w = _check_and_collect(weights, m["model_id"], expected, name)
    return GenreModel(
        layers=layers,
        weights=w,
        labels=tuple(m["labels"]),
        name=m["name"],
        model_id=int(m["model_id"]),
        block_size=int(m["block_size"]),
        max_iter=int(m["max_iter"]),
        seed=int(m["seed"]),
        stop_words=tuple(m["stop_words"]) if "stop_words" in m else ENGLISH_STOP_WORDS,
    )


def load_model_from_dir(spark: SparkSession, tables_dir: str, name: str) -> GenreModel:
    """Load a model by name from a folder holding the ``mlp_models`` and
    ``mlp_weights`` Parquet tables."""
    base = tables_dir.rstrip("/")
    return load_model_from_tables(
        spark.read.parquet(f"{base}/mlp_models.parquet"),
        spark.read.parquet(f"{base}/mlp_weights.parquet"),
        name,
    )


def model_tables(spark: SparkSession, model: GenreModel) -> tuple[DataFrame, DataFrame]:
    """The model as a one-row model table and its weight table."""
    model_id = model.model_id if model.model_id is not None else 0
    meta = spark.createDataFrame(
        [(model_id, model.name, list(model.layers), model.num_features, list(model.labels),
          model.block_size, model.max_iter, model.seed,
          _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), list(model.stop_words))],
        MODEL_COLUMNS,
    )
    pdf = pd.DataFrame({
        "model_id": np.full(model.weights.size, model_id, dtype=np.int64),
        "pos": np.arange(model.weights.size, dtype=np.int32),
        "weight": model.weights,
    })
    weights = spark.createDataFrame(pdf, "model_id bigint, pos int, weight double")
    return meta, weights


def save_model(spark: SparkSession, model: GenreModel, path: str) -> str:
    """Save the model under ``path`` in place of the last one; return its folder.

    Errors propagate: a failed save fails the job and leaves the last model.
    """
    meta, weights = model_tables(spark, model)

    def write(folder: str) -> None:
        weights.write.parquet(f"{folder}/weights")
        meta.coalesce(1).write.parquet(f"{folder}/models")

    return replace_output(spark, path, write)


def load_model(spark: SparkSession, path: str) -> GenreModel:
    """Load the model saved under ``path``."""
    folder = newest_version(spark, path)
    meta = spark.read.parquet(f"{folder}/models")
    return load_model_from_tables(meta, spark.read.parquet(f"{folder}/weights"), meta.first()["name"])


def expected_weights(layers: F.Column) -> F.Column:
    """Weights and biases implied by a layer-size array column."""
    pairs = F.arrays_zip(
        F.slice(layers, 1, F.size(layers) - 1).alias("a"), F.slice(layers, 2, F.size(layers) - 1).alias("b")
    )
    per_layer = F.transform(pairs, lambda x: x["a"].cast("bigint") * x["b"] + x["b"])
    return F.aggregate(per_layer, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def check_models(models: DataFrame, weights: DataFrame) -> DataFrame:
    """Completeness and consistency of every model found in either table.

    Weights are first counted per (model, position) and then per model, so
    the work is two partial aggregations whatever the size of one model.
    """
    m = models.select(
        "model_id",
        expected_weights(F.col("layers")).alias("expected"),
        (
            (F.element_at("layers", 1) == F.col("num_features"))
            & (F.element_at("layers", -1) == F.size("labels"))
        ).alias("shape_ok"),
    )
    bad = F.col("weight").isNull() | F.isnan("weight") | (F.abs("weight") == float("inf"))
    per_pos = weights.groupBy("model_id", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum(bad.cast("int")).alias("bad")
    )
    placed = per_pos.join(m.select("model_id", "expected"), "model_id", "left")
    in_range = (F.col("pos") >= 0) & (F.col("pos") < F.col("expected"))
    w = placed.groupBy("model_id").agg(
        F.sum("n").alias("present"),
        F.sum((F.col("n") > 1).cast("int")).alias("repeated"),
        F.sum("bad").alias("bad"),
        F.sum(in_range.cast("int")).alias("in_range"),
        F.sum(F.when(~in_range, F.col("n")).otherwise(0)).alias("out_rows"),
    )
    both = m.withColumn("in_models", F.lit(True)).join(w, "model_id", "full")
    missing = F.col("expected") - F.coalesce("in_range", F.lit(0))
    extra = F.when(F.col("expected").isNotNull(), F.coalesce("out_rows", F.lit(0)))
    repeated = F.coalesce("repeated", F.lit(0))
    ok = F.coalesce(
        F.col("in_models") & (missing == 0) & (extra == 0) & (repeated == 0) & F.col("shape_ok")
        & (F.coalesce("bad", F.lit(0)) == 0),
        F.lit(False),
    )
    return both.select(
        "model_id",
        F.col("expected").cast("bigint"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        missing.cast("bigint").alias("missing"),
        extra.cast("bigint").alias("extra"),
        repeated.cast("bigint").alias("repeated"),
        ok.alias("ok"),
    )


def save_pipeline(pipeline_model, path: str) -> str:
    """Save a fitted Spark ML ``PipelineModel`` (stages and weights) under ``path``
    in place of the last one; return its folder."""
    return replace_output(SparkSession.active(), path, lambda folder: pipeline_model.write().save(folder))


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the ``PipelineModel`` saved under ``path``."""
    return PipelineModel.load(newest_version(spark, path))
