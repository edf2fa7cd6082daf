"""Training jobs: fit the genre network, trace its loss, evaluate it, refit
and save it, and score the catalogue with a freshly trained model.

The feature table is checkpointed to the shared checkpoint folder before
fitting, so neither a second reader nor a lost executor reruns stemming. The
split is computed on that materialised table, so it cannot change between the
fit and the evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.stemming import with_stems
from genrecast.operators import features as FE
from genrecast.operators import scoring, split
from genrecast.operators.training import train_genre_model
from genrecast.plans.catalog import catalog_scores
from genrecast.plans.common import SMALL_MODEL, spread, table
from genrecast.plans.corpus import usable_features, usable_songs
from genrecast.plans.models import saved_model
from genrecast.session import checkpoint_root, work_dir
from genrecast.sources import models as store
from genrecast.sources.corpus import CORPUS_TEXT_COLUMNS, read_corpus_csv
from genrecast.sources.requests import first_deliveries
from genrecast.streaming.requests import score_requests
from genrecast.vocabulary import ENGLISH_STOP_WORDS

WIDTH = FE.DEFAULT_WIDTH
HIDDEN = (100, 50)
MAX_ITER = 100
BLOCK_SIZE = 128
TOL = 1e-6
SEED = 1234


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_network(train: DataFrame, name: str = "genre_mlp", **settings):
    return train_genre_model(
        train, WIDTH, hidden=HIDDEN, block_size=BLOCK_SIZE, max_iter=MAX_ITER, tol=TOL, seed=SEED, name=name, **settings
    )


def side_by_side(spark: SparkSession, fit: Callable, of: Iterable, parallelism: int = 5) -> list:
    """The results of ``fit`` for each item. An iteration of training is a short
    job, so several fits at a time fill the cluster better than one."""
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit), of))


def _keyed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["song_id", "label", "indices", "values", "side"]
    return materialize(usable_features(spark, tables_dir, WIDTH).select(*cols))


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted weights (pos, weight) of the network trained on the keyed
    training side."""
    feats = _keyed_features(spark, tables_dir)
    model, _ = fit_network(feats.where(F.col("side") == "train"))
    return store.model_tables(spark, model)[1].select("pos", "weight")


def mlp_training_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training objective after each optimizer iteration."""
    feats = _keyed_features(spark, tables_dir)
    _, history = fit_network(feats.where(F.col("side") == "train"))
    rows = [(i, float(v)) for i, v in enumerate(history) if i >= 1]
    return spark.createDataFrame(rows, "iteration int, loss double")


def evaluate_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the keyed training side, report accuracy on the test side."""
    feats = _keyed_features(spark, tables_dir)
    train = feats.where(F.col("side") == "train")
    test = feats.where(F.col("side") == "test")
    model, _ = fit_network(train)
    scored = scoring.score_features(test, model)
    acc = scoring.accuracy(scored).first()
    n_train = train.count()
    return spark.createDataFrame(
        [(n_train, acc["n_rows"], acc["accuracy"])], "n_train bigint, n_test bigint, accuracy double"
    )


def _all_usable(spark: SparkSession, tables_dir: str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    cols = ["song_id", "label", "indices", "values"]
    return materialize(usable_features(spark, tables_dir, WIDTH, stop_words).select(*cols))


def cross_validate_genres(spark: SparkSession, tables_dir: str, folds: int = 5, parallelism: int = 5) -> DataFrame:
    """Predict every usable song with a network that never saw its lyrics.

    Songs are dealt into folds by their lyrics, so copies of a text share a fold.
    One network per fold learns from all other folds, ``parallelism`` of them at a
    time; features are made once. A low ``label_probability`` points to a doubtful
    label.
    """
    fold = F.floor(F.col("key_bucket") * folds / 100).cast("int").alias("fold")
    feats = materialize(usable_features(spark, tables_dir, WIDTH).select("song_id", "label", "indices", "values", fold))

    def predict(number: int) -> DataFrame:
        model, _ = fit_network(feats.where(F.col("fold") != number))
        return scoring.score_features(feats.where(F.col("fold") == number), model)

    predicted = side_by_side(spark, predict, range(folds), parallelism)
    return reduce(DataFrame.unionAll, predicted).select(
        "song_id", "label", "fold", F.col("prediction").cast("int"), F.get("probability", "label").alias("label_probability")
    )


def song_passages(songs: DataFrame, size: int = 4, text_col: str = "lyrics") -> DataFrame:
    """Replace each song's text by passages of ``size`` lines: one row per passage
    with its 1-based ``block`` and its ``stems``, line by line.

    Lines end with CRLF, LF or CR. Passages are cut inside each row, without a
    shuffle; those without stems are dropped.
    """
    lines = F.split(text_col, r"\r\n|\n|\r", -1)
    rows = songs.withColumn("__lines", lines).drop(text_col)
    blocks = F.sequence(F.lit(1), F.ceil(F.size("__lines") / F.lit(size)).cast("int"))
    rows = rows.select("*", F.explode(blocks).alias("block"))
    own = F.slice("__lines", (F.col("block") - 1) * size + 1, size)
    tokens = F.flatten(F.transform(own, lambda line: T.filtered_tokens(line)))
    return with_stems(rows.withColumn("__tokens", tokens).drop("__lines"), "__tokens", "stems").where(F.size("stems") > 0).drop("__tokens")


def fit_passage_classifier(
    spark: SparkSession, tables_dir: str, settings_of: str = SMALL_MODEL, model_path: str | None = None
) -> DataFrame:
    """Train a network on four-line passages, each with its song's label, so that
    short texts get a model fitted to them; save it and predict every passage.

    Layers and training settings are those of the saved model ``settings_of``. A
    song's passages all lie on its side of the keyed split.
    """
    like = saved_model(spark, tables_dir, settings_of)
    songs = table(spark, tables_dir, "songs", costly=True).select("song_id", "genre", "lyrics")
    songs = split.keyed_split(usable_songs(songs), "lyrics", 0.8, SEED).select("song_id", "label", "side", "lyrics")
    rows = FE.hash_term_counts(song_passages(songs), "stems", like.num_features).drop("stems")
    rows = materialize(rows)
    model, _ = train_genre_model(
        rows.where(F.col("side") == "train"), like.num_features, labels=like.labels, hidden=like.layers[1:-1],
        block_size=like.block_size, max_iter=like.max_iter, tol=TOL, seed=like.seed, name="genre_passages",
    )
    store.save_model(spark, model, model_path or work_dir(spark, "passage-model"))
    return scoring.score_features(rows, model).select("song_id", "block", "side", "label", F.col("prediction").cast("int"))


#: Words of songs that say nothing about their genre.
SUNG_WORDS = ("oh", "ooh", "yeah")


def retrain_and_answer_requests(
    spark: SparkSession, tables_dir: str, extra_stop_words: Sequence[str] = SUNG_WORDS, model_path: str | None = None
) -> DataFrame:
    """The full cycle: retrain on all usable songs without some more stop words,
    save the model in place of the last one, and answer the stored scoring
    requests with nothing but the saved folder.
    """
    path = model_path or work_dir(spark, "retrained-model")
    stop_words = (*ENGLISH_STOP_WORDS, *extra_stop_words)
    feats = _all_usable(spark, tables_dir, stop_words)
    model, _ = fit_network(feats, stop_words=stop_words)
    store.save_model(spark, model, path)
    return answer_requests(spark, tables_dir, path)


def answer_requests(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Answer each stored request once with the model saved under ``model_path``:
    its class names and their probabilities, null unless the status is ok."""
    model = store.load_model(spark, model_path)
    requests = table(spark, tables_dir, "predict_requests").select("request_id", "received_at", "body")
    scored = score_requests(first_deliveries(requests), model)
    genres = F.when(F.col("status") == "ok", F.array(*map(F.lit, model.labels)))
    return scored.select("request_id", "status", genres.alias("genres"), "probability")


def fit_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit on every usable row and report in-sample predictions."""
    feats = _all_usable(spark, tables_dir)
    model, _ = fit_network(feats)
    scored = scoring.score_features(feats, model)
    return scored.select("song_id", F.col("label").cast("double"), "prediction")


def fit_and_score_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the whole corpus, then predict a genre for every catalogue
    track (status and top class)."""
    feats = _all_usable(spark, tables_dir)
    model, _ = fit_network(feats)
    return catalog_scores(spark, tables_dir, model).select("track_id", "status", "top_class")


def train_evaluate_save(spark: SparkSession, csv_path: str, model_path: str) -> DataFrame:
    """The training entry point: read the corpus export (header CSV files) and
    train on it, see :func:`train_evaluate_save_corpus`."""
    return train_evaluate_save_corpus(spread(read_corpus_csv(spark, csv_path, CORPUS_TEXT_COLUMNS), costly=True), model_path)


def train_evaluate_save_corpus(corpus: DataFrame, model_path: str, text_col: str = "lyrics", genre_col: str = "genre") -> DataFrame:
    """Train, evaluate, refit and save from a labelled corpus DataFrame.

    Counts and sets aside unusable rows (unlabelled, no text, no tokens),
    splits the rest at random 80/20 (seed 1234), fits the network on the
    training side and measures holdout accuracy, refits on every usable row
    and saves that model under ``model_path`` in place of the last one (a failed save
    fails the job). Returns one row of counts and the accuracy.
    """
    spark = corpus.sparkSession
    songs = corpus.select(T.encode_labels(genre_col).alias("label"), F.col(text_col).alias("text"))
    songs = songs.withColumn("filtered", T.filtered_tokens("text"))
    reason = (
        F.when(F.col("label") == -1, "unlabelled")
        .when(F.col("text").isNull(), "no_text")
        .when(F.size("filtered") == 0, "no_tokens")
        .otherwise("used")
    )
    tokens = F.coalesce("filtered", F.array().cast("array<string>")).alias("filtered")
    stemmed = with_stems(songs.select("label", reason.alias("reason"), tokens), "filtered")
    rows = FE.hash_term_counts(stemmed, "stems", WIDTH)
    rows = split.random_split(rows.select("label", "reason", "indices", "values"), (0.8, 0.2), SEED)
    # The text is processed once: counts, sides and both fits use the stored rows.
    rows = materialize(rows)
    counts = {r["reason"]: r["n"] for r in rows.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    used = rows.where(F.col("reason") == "used")
    train = used.where(F.col("side") == "train")
    model, _ = fit_network(train)
    acc = scoring.accuracy(scoring.score_features(used.where(F.col("side") == "test"), model)).first()
    n_train = train.count()
    full, _ = fit_network(used)
    store.save_model(spark, full, model_path)
    n_used = counts.get("used", 0)
    row = (
        sum(counts.values()), counts.get("unlabelled", 0), counts.get("no_text", 0), counts.get("no_tokens", 0),
        n_used, n_train, acc["n_rows"], acc["accuracy"],
    )
    return spark.createDataFrame(
        [row],
        "n_rows bigint, n_unlabelled bigint, n_no_text bigint, n_no_tokens bigint, n_used bigint, "
        "n_train bigint, n_test bigint, accuracy double",
    )
