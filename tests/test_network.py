"""The forward pass, model tables, saving and loading, and result shaping."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from genrecast.operators import features as FE
from genrecast.operators import scoring
from genrecast.operators.network import GenreModel, forward_sparse, score_features, weight_count
from genrecast.sources import models as store
from genrecast.vocabulary import GENRES


def _model(layers=(16, 6, 8), seed=3):
    rng = np.random.default_rng(seed)
    return GenreModel(layers=layers, weights=rng.normal(0, 0.5, weight_count(layers)))


def _dense_loop(x: np.ndarray, model: GenreModel) -> np.ndarray:
    a, o = x, 0
    layers = model.layers
    for k, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:])):
        w = model.weights[o : o + n_in * n_out].reshape(n_in, n_out)
        b = model.weights[o + n_in * n_out : o + n_in * n_out + n_out]
        o += n_in * n_out + n_out
        z = np.array([[sum(a[r, i] * w[i, j] for i in range(n_in)) + b[j] for j in range(n_out)] for r in range(a.shape[0])])
        a = 1 / (1 + np.exp(-z)) if k < len(layers) - 2 else np.exp(z - z.max(1, keepdims=True))
    return a / a.sum(1, keepdims=True)


def test_forward_matches_dense_loop():
    model = _model()
    x = np.zeros((3, 16))
    x[0, [1, 5]] = [2.0, 1.0]
    x[2, 15] = 3.0
    offsets = np.array([0, 2, 2, 3])
    idx = np.array([1, 5, 15])
    val = np.array([2.0, 1.0, 3.0])
    got = forward_sparse(offsets, idx, val, model.layers, model.weights)
    assert np.allclose(got, _dense_loop(x, model), atol=1e-12)
    assert np.allclose(got.sum(1), 1.0)


def test_scores_match_spark_ml(spark, sf001):
    model = store.load_model_from_dir(spark, sf001, "genre_mlp_small")
    songs = spark.read.parquet(f"{sf001}/songs.parquet").where(F.col("lyrics").isNotNull())
    feats = FE.featurize(songs, "lyrics", model.num_features, vector_col="features").where(F.size("stems") > 0)
    ours = score_features(feats, model).select("song_id", "probability")
    mlp = MultilayerPerceptronClassifier(
        layers=list(model.layers), initialWeights=Vectors.dense(model.weights), maxIter=0
    ).fit(feats.select("features", F.lit(0.0).alias("label")))
    theirs = mlp.transform(feats).select("song_id", vector_to_array("probability").alias("p"))
    # Repeated song ids are copies of the whole row, so they score alike.
    rows = ours.join(theirs, "song_id").collect()
    assert rows
    assert max(abs(a - b) for r in rows for a, b in zip(r["probability"], r["p"])) < 1e-12


def test_row_result_does_not_depend_on_batch(spark):
    model = _model()
    df = spark.createDataFrame(
        [(i, [i % 16, (i * 7) % 16], [1.0, float(i % 3 + 1)]) for i in range(200)],
        "i int, indices array<int>, values array<double>",
    )
    one = {r["i"]: r["probability"] for r in score_features(df.coalesce(1), model).collect()}
    many = {r["i"]: r["probability"] for r in score_features(df.repartition(9), model).collect()}
    assert one == many


def test_top_class_ties_and_text(spark):
    model = GenreModel(layers=(2, 8), weights=np.zeros(weight_count((2, 8))))
    df = spark.createDataFrame(
        [(1, [0.125, 0.0, 0.25, 0.0, 0.0, 0.625, 0.0, 0.0]), (2, [0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5]), (3, None)],
        "i int, probability array<double>",
    )
    out = scoring.with_top_class(df, model).withColumn("txt", scoring.top_text("top_class", "top_probability"))
    got = {r["i"]: (r["top_index"], r["top_class"], r["txt"]) for r in out.collect()}
    assert got == {1: (5, "rock", "rock (62.50%)"), 2: (1, "country", "country (50.00%)"), 3: (None, None, None)}
    per_class = scoring.class_probabilities(df.where("i = 1"), ["i"], model).orderBy("class_index").collect()
    assert [r["class_name"] for r in per_class] == list(GENRES)
    assert per_class[5]["percent"] == "62.5%" and per_class[0]["percent"] == "12.5%"


def test_accuracy_counts(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 1.0), (5, 5.0)], "label int, prediction double")
    row = scoring.accuracy(df).first()
    assert (row["n_rows"], row["n_correct"], row["accuracy"]) == (4, 3, 0.75)
    empty = scoring.accuracy(df.where("label > 99")).first()
    assert (empty["n_rows"], empty["n_correct"], empty["accuracy"]) == (0, 0, None)


def test_save_load_round_trip(spark, scratch, sf001):
    model = store.load_model_from_dir(spark, sf001, "genre_mlp_small")
    path = f"{scratch}/model"
    store.save_model(spark, model, path)
    store.save_model(spark, model, path)
    again = store.load_model(spark, path)
    assert again.layers == model.layers and again.labels == model.labels
    assert np.array_equal(again.weights, model.weights)


def test_incomplete_weights_are_refused(spark):
    models = spark.createDataFrame(
        [(1, "m", [2, 8], 2, list(GENRES), 128, 1, 1, None, ["a"])], store.MODEL_COLUMNS
    )
    weights = spark.createDataFrame([(1, p, 0.1) for p in range(23)], "model_id bigint, pos int, weight double")
    with pytest.raises(ValueError):
        store.load_model_from_tables(models, weights, "m")


def test_check_models_flags_problems(spark):
    models = spark.createDataFrame(
        [(1, "good", [2, 8], 2, list(GENRES), 128, 1, 1, None, ["a"]), (2, "holes", [2, 8], 2, list(GENRES), 128, 1, 1, None, ["a"]),
         (3, "shape", [3, 8], 2, list(GENRES), 128, 1, 1, None, ["a"])],
        store.MODEL_COLUMNS,
    )
    rows = [(1, p, 0.5) for p in range(24)]
    rows += [(2, p, 0.5) for p in range(20)] + [(2, 3, 0.5), (2, 30, 0.5), (2, 5, float("nan"))]
    rows += [(3, p, 0.5) for p in range(32)] + [(9, 0, 1.0)]
    weights = spark.createDataFrame(rows, "model_id bigint, pos int, weight double")
    got = {r["model_id"]: r.asDict() for r in store.check_models(models, weights).collect()}
    assert got[1]["ok"] and got[1]["expected"] == 24 and got[1]["missing"] == 0
    assert got[2]["missing"] == 4 and got[2]["extra"] == 1 and got[2]["repeated"] == 2 and not got[2]["ok"]
    assert got[3]["expected"] == 32 and got[3]["missing"] == 0 and not got[3]["ok"]
    assert got[9]["expected"] is None and got[9]["present"] == 1 and not got[9]["ok"]
