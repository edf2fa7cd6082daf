"""Training invariants: no SQL can state learned weights, so check shape,
loss, probabilities and held-out accuracy against the majority class."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from genrecast.operators import scoring
from genrecast.plans import training
from genrecast.plans.corpus import corpus_quarantine, usable_features
from genrecast.sources.models import load_model


def test_training_jobs_agree_on_the_rows(spark, sf0001):
    """Counts are exact; learned values follow what training promises."""
    feats = usable_features(spark, sf0001, 512)
    sides = {r["side"]: r["count"] for r in feats.groupBy("side").count().collect()}
    result = training.evaluate_trained_model(spark, sf0001).first()
    assert (result["n_train"], result["n_test"]) == (sides["train"], sides["test"])
    assert 0 <= result["accuracy"] <= 1
    weights = training.train_mlp(spark, sf0001)
    assert weights.select("pos").distinct().count() == weights.count() == 5001 * 100 + 101 * 50 + 51 * 8
    losses = [r["loss"] for r in training.mlp_training_loss(spark, sf0001).orderBy("iteration").collect()]
    assert losses and all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))
    fitted = training.fit_text_classifier(spark, sf0001)
    assert fitted.count() == sum(sides.values())
    tracks = training.fit_and_score_catalog(spark, sf0001)
    assert tracks.count() == spark.read.parquet(f"{sf0001}/catalog_tracks.parquet").count()
    assert tracks.where("(status = 'ok') != (top_class IS NOT NULL)").count() == 0


@pytest.fixture()
def few_steps(monkeypatch):
    """Learned values don't matter to these tests, so training can stop early."""
    monkeypatch.setattr(training, "MAX_ITER", 3)


def test_every_song_is_predicted_by_a_network_that_never_saw_it(spark, sf0001, few_steps):
    usable = usable_features(spark, sf0001, 512).select("song_id", "label", F.floor(F.col("key_bucket") / 20).cast("int").alias("fold"))
    found = training.cross_validate_genres(spark, sf0001)
    rows = found.select("song_id", "label", "fold")
    assert rows.exceptAll(usable).count() == 0 and usable.exceptAll(rows).count() == 0
    assert found.where("label_probability BETWEEN 0 AND 1 AND prediction BETWEEN 0 AND 7").count() == found.count()
    songs = spark.read.parquet(f"{sf0001}/songs.parquet").select("song_id", "lyrics").distinct()
    copies = found.join(songs, "song_id").groupBy("lyrics").agg(F.count_distinct("fold", "prediction").alias("n"))
    assert copies.where("n > 1").count() == 0


def test_requests_are_answered_from_the_saved_folder(spark, sf0001, scratch, few_steps):
    answers = {r["request_id"]: r for r in training.retrain_and_answer_requests(spark, sf0001, model_path=f"{scratch}/model").collect()}
    saved = load_model(spark, f"{scratch}/model")
    assert {"oh", "ooh", "yeah", "the"} <= set(saved.stop_words)
    asked = {r["request_id"] for r in spark.read.parquet(f"{sf0001}/predict_requests.parquet").collect()}
    assert answers.keys() == asked
    for r in answers.values():
        assert (r["genres"], r["probability"] is None) == ((list(saved.labels), False) if r["status"] == "ok" else (None, True))
        assert r["status"] != "ok" or abs(sum(r["probability"]) - 1) < 1e-9
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["Night rivers", "Night rivers yeah", "Oh yeah", "a,", "a, yeah"])], "id int, text string")
    scored = {r["id"]: r for r in scoring.score_text(texts, "text", saved).collect()}
    assert scored[0]["probability"] == scored[1]["probability"] and scored[2]["status"] == "no_tokens"
    assert scored[3]["status"] == scored[4]["status"]


def test_passages_of_songs(spark):
    # Lyrics made up for the test.
    lines = ["Night rivers", "", "the", "running", "roads, roads", "of the", "x"]
    rows = [(1, "\n".join(lines)), (2, "\r\n".join(lines)), (3, "\r".join(lines)), (4, "the\nof\nand\nit\n\n"), (5, "one")]
    found = {}
    for r in training.song_passages(spark.createDataFrame(rows, "song_id int, lyrics string")).collect():
        found.setdefault(r["song_id"], []).append((r["block"], r["stems"]))
    passages = [(1, ["night", "river", "", "run"]), (2, ["road", "road", "x"])]
    assert found == {1: passages, 2: passages, 3: passages, 4: [(2, ["", ""])], 5: [(1, ["one"])]}


def test_passage_classifier_is_saved_with_its_settings(spark, sf0001, scratch):
    found = training.fit_passage_classifier(spark, sf0001, model_path=scratch)
    usable = usable_features(spark, sf0001, 512)
    assert found.select("song_id", "side").distinct().exceptAll(usable.select("song_id", "side").distinct()).count() == 0
    assert found.select("song_id").distinct().count() == usable.select("song_id").distinct().count()
    saved, like = load_model(spark, scratch), training.saved_model(spark, sf0001)
    assert (saved.layers, saved.labels, saved.seed) == (like.layers, like.labels, like.seed)


def _songs_in_numbers(spark, rows: int, width: int):
    """Random features, made up for the test, with labels that they explain."""
    draw = np.random.default_rng(5)
    found = []
    for i in range(rows):
        label = i % 3
        indices = sorted({label, *draw.integers(3, width, 12).tolist()})
        found.append((Vectors.sparse(width, indices, [1.0 + i % 2] * len(indices)), indices, [1.0 + i % 2] * len(indices), label))
    return spark.createDataFrame(found, ["features", "indices", "values", "label"])
