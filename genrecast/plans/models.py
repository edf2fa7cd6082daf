"""Jobs that use a saved genre model: scoring the corpus, accuracy, and
checking, loading and saving models.

The model is read once from the model tables (its weights are validated
against the declared layers before they leave the cluster) and broadcast;
scoring the corpus is then a single map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.operators import scoring, split
from genrecast.operators.network import GenreModel
from genrecast.plans.common import SMALL_MODEL, table
from genrecast.session import work_dir
from genrecast.sources import models as store


def saved_model(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> GenreModel:
    """The model called ``name`` in the folder's model tables."""
    return store.load_model_from_dir(spark, tables_dir, name)


def scored_corpus(spark: SparkSession, tables_dir: str, model: GenreModel) -> DataFrame:
    """Corpus rows with label, status, probability and prediction."""
    songs = table(spark, tables_dir, "songs", row_local=True).select("song_id", "genre", "lyrics")
    songs = songs.withColumn("label", T.encode_labels("genre"))
    return scoring.score_text(songs, "lyrics", model)


def predict(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Class probabilities and predicted class of every corpus text, or the
    status saying why a text cannot be scored."""
    model = saved_model(spark, tables_dir, name)
    return scored_corpus(spark, tables_dir, model).select("song_id", "status", "probability", "prediction")


def class_probabilities(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Every genre with its probability and percentage, per scored text."""
    model = saved_model(spark, tables_dir, name)
    scored = scored_corpus(spark, tables_dir, model).where(F.col("status") == "ok")
    return scoring.class_probabilities(scored, ["song_id"], model)


def top_class(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Most probable genre of each scored text, as score and display text."""
    model = saved_model(spark, tables_dir, name)
    scored = scored_corpus(spark, tables_dir, model).where(F.col("status") == "ok")
    return scoring.with_top_class(scored, model).select(
        "song_id", "top_index", "top_class", "top_probability",
        scoring.top_text("top_class", "top_probability").alias("top_text"),
    )


def accuracy(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Share of labelled, scorable corpus rows the saved model gets right."""
    model = saved_model(spark, tables_dir, name)
    scored = scored_corpus(spark, tables_dir, model)
    return scoring.accuracy(scored.where((F.col("label") != -1) & (F.col("status") == "ok")))


def holdout_accuracy_given_model(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Accuracy of the saved model on the keyed held-out side only.

    Rows of the test side that cannot be scored count as wrong.
    """
    model = saved_model(spark, tables_dir, name)
    songs = table(spark, tables_dir, "songs", row_local=True).select("song_id", "genre", "lyrics")
    songs = songs.withColumn("label", T.encode_labels("genre")).withColumn("__kept", T.filtered_tokens("lyrics"))
    usable = songs.where((F.col("label") != -1) & F.col("lyrics").isNotNull() & (F.size("__kept") > 0))
    test = split.keyed_split(usable, "lyrics", 0.8, 1234).where(F.col("side") == "test")
    return scoring.accuracy(scoring.score_text(test.drop("__kept"), "lyrics", model))


def model_class_confusion(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """How a saved model's predictions spread over the true genres: one row
    per (label, predicted class) pair that occurs among labelled, scorable
    corpus rows. The diagonal sums to the correct count of ``accuracy``."""
    model = saved_model(spark, tables_dir, name)
    scored = scored_corpus(spark, tables_dir, model).where((F.col("label") != -1) & (F.col("status") == "ok"))
    pairs = scored.select("label", F.col("prediction").cast("int").alias("predicted"))
    counts = pairs.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "label",
        T.label_name("label", model.labels).alias("genre"),
        "predicted",
        T.label_name("predicted", model.labels).alias("predicted_genre"),
        "n_rows",
    )


def utc_week(time_col: str) -> Column:
    """Start of a time's week in UTC, whatever the session's time zone."""
    zone = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc("week", F.to_utc_timestamp(time_col, zone)), zone)


def genre_share_by_ingest_week(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Share of each predicted genre among scorable corpus rows per week of
    ``ingested_at`` (weeks start on Monday, UTC), to watch how the corpus and
    the model's view of it drift. Shares of a week sum to 1.

    Rows are first counted per (week, genre) with a partial aggregation; the
    per-week total is a window over that small table.
    """
    model = saved_model(spark, tables_dir, name)
    songs = table(spark, tables_dir, "songs", row_local=True).select("song_id", "lyrics", "ingested_at")
    scored = scoring.score_text(songs.select("song_id", "lyrics", utc_week("ingested_at").alias("week")), "lyrics", model)
    counts = (
        scored.where(F.col("status") == "ok")
        .select("week", F.col("prediction").cast("int").alias("predicted"))
        .groupBy("week", "predicted")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    week_total = F.sum("n_rows").over(Window.partitionBy("week"))
    return counts.select(
        "week",
        T.label_name("predicted", model.labels).alias("predicted_genre"),
        "n_rows",
        (F.col("n_rows") / week_total).alias("share"),
    )


def check_model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: expected, present, missing, extra and repeated weight
    positions, and whether the model is complete and consistent."""
    return store.check_models(table(spark, tables_dir, "mlp_models"), table(spark, tables_dir, "mlp_weights"))


CHECK_MODEL_WEIGHTS_SQL = """
WITH m AS (
  SELECT model_id, num_features, layers, labels,
         CAST(list_sum(list_transform(range(1, len(layers)), lambda i: layers[i] * layers[i + 1] + layers[i + 1])) AS BIGINT) AS expected
  FROM mlp_models),
p AS (SELECT model_id, pos, count(*) AS n,
             sum(CASE WHEN weight IS NULL OR isnan(weight) OR isinf(weight) THEN 1 ELSE 0 END) AS bad
      FROM mlp_weights GROUP BY model_id, pos),
w AS (SELECT p.model_id, sum(p.n) AS present, count(*) FILTER (WHERE p.n > 1) AS repeated,
             sum(p.bad) AS bad,
             count(*) FILTER (WHERE p.pos >= 0 AND p.pos < m.expected) AS in_range,
             sum(p.n) FILTER (WHERE p.pos < 0 OR p.pos >= m.expected) AS out_rows
      FROM p LEFT JOIN m ON p.model_id = m.model_id GROUP BY p.model_id),
ids AS (SELECT model_id FROM m UNION SELECT model_id FROM w)
SELECT ids.model_id, m.expected,
       CAST(coalesce(w.present, 0) AS BIGINT) AS present,
       CAST(m.expected - coalesce(w.in_range, 0) AS BIGINT) AS missing,
       CAST(CASE WHEN m.expected IS NULL THEN NULL ELSE coalesce(w.out_rows, 0) END AS BIGINT) AS extra,
       CAST(coalesce(w.repeated, 0) AS BIGINT) AS repeated,
       coalesce(m.model_id IS NOT NULL AND m.expected - coalesce(w.in_range, 0) = 0
                AND coalesce(w.out_rows, 0) = 0 AND coalesce(w.repeated, 0) = 0
                AND m.layers[1] = m.num_features AND m.layers[len(m.layers)] = len(m.labels)
                AND coalesce(w.bad, 0) = 0, false) AS ok
FROM ids LEFT JOIN m ON ids.model_id = m.model_id LEFT JOIN w ON ids.model_id = w.model_id
"""


def load_model(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Load the model once and describe what was loaded."""
    model = saved_model(spark, tables_dir, name)
    return _describe(spark, model)


def save_model(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL, path: str | None = None) -> DataFrame:
    """Save the model to a folder (overwriting), load it back, and describe
    the reloaded model with whether its weights came back unchanged."""
    model = saved_model(spark, tables_dir, name)
    path = path or work_dir(spark, "model")
    store.save_model(spark, model, path)
    again = store.load_model(spark, path)
    same = bool(
        again.layers == model.layers and again.labels == model.labels and (again.weights == model.weights).all()
    )
    return _describe(spark, again).withColumn("path", F.lit(path)).withColumn("round_trip_equal", F.lit(same))


def _describe(spark: SparkSession, model: GenreModel) -> DataFrame:
    return spark.createDataFrame(
        [(model.model_id, model.name, list(model.layers), model.num_features, list(model.labels),
          int(model.weights.size), float(model.weights.sum()))],
        "model_id bigint, name string, layers array<int>, num_features int, labels array<string>, "
        "n_weights bigint, weight_sum double",
    )
