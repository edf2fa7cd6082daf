"""Pipeline stages give the job's features, and a fitted pipeline saves and
loads with the same predictions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.operators import features as FE
from genrecast.operators import stages as S
from genrecast.sources import models as store
from genrecast.vocabulary import ENGLISH_STOP_WORDS, GENRES


def test_feature_stages_equal_featurize(spark, sf001):
    songs = spark.read.parquet(f"{sf001}/songs.parquet").where(F.col("lyrics").isNotNull()).dropDuplicates(["song_id"])
    model = Pipeline(stages=S.feature_stages("lyrics", 512)).fit(songs)
    via_stages = model.transform(songs).select("song_id", F.unwrap_udt("features").indices.alias("i"))
    direct = FE.featurize(songs.select("song_id", "lyrics"), "lyrics", 512).select("song_id", F.col("indices").alias("i"))
    assert via_stages.exceptAll(direct).count() == 0 and direct.exceptAll(via_stages).count() == 0


def test_pipeline_round_trip(spark, sf001, scratch):
    songs = spark.read.parquet(f"{sf001}/songs.parquet").withColumn("label", T.encode_labels("genre"))
    train = S.usable_for_fit(songs.where(F.col("lyrics").isNotNull()))
    fitted = S.genre_pipeline(num_features=256, hidden=(8,), max_iter=5).fit(train)
    path = f"{scratch}/pipeline"
    store.save_pipeline(fitted, path)
    store.save_pipeline(fitted, path)
    again = store.load_pipeline(spark, path)
    a = fitted.transform(train).select("song_id", vector_to_array("probability").alias("p"))
    b = again.transform(train).select("song_id", vector_to_array("probability").alias("p"))
    assert a.exceptAll(b).count() == 0
    named = again.transform(train).select(T.label_name(F.col("prediction").cast("int"), GENRES).alias("want"), "top_class")
    assert named.where("want <=> top_class").count() == train.count()
    assert again.stages[2].getOrDefault("stopWords") == list(ENGLISH_STOP_WORDS)
    assert [type(s).__name__ for s in again.stages][:4] == ["LyricsCleaner", "LyricsTokenizer", "StopWordFilter", "Porter2Stemmer"]


def test_passages_keep_the_label_of_their_first_row(spark):
    rows = spark.createDataFrame([("a", 1, "x", 2.0), ("a", 2, "y", 5.0)], "id string, row_number long, sentence string, label double")
    passage = S.PassageGrouper(size=2, labelCol="label").transform(rows).first()
    assert (passage["tokens"], passage["label"]) == (["x", "y"], 2.0)


def test_token_table_stages(spark):
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", ["z"])], "id string, stems array<string>")
    numbered = S.RowNumberer(idCol="id").transform(df)
    table = S.TokenExploder(inputCol="stems", keys=["id", "row_number"]).transform(numbered)
    sentences = S.SentenceJoiner(keys=["id", "row_number"]).transform(table)
    passages = S.PassageGrouper(idCol="id", rowCol="row_number", size=2).transform(sentences)
    assert sorted((r["id"], r["block"], r["tokens"]) for r in passages.collect()) == [("a", 1, ["x", "y"]), ("b", 1, ["z"])]
