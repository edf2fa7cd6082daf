"""Hashed term counts, the token-table path, and the plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.stemming import stem_tokens
from genrecast.operators import features as FE
from genrecast.operators import ids, tokens


def _counts(spark, rows, width=5000):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, value string")
    out = FE.featurize(df, "value", width).orderBy("i").collect()
    return [None if r["indices"] is None else dict(zip(r["indices"], r["values"])) for r in out]


def test_worked_buckets(spark):
    # Lyric snippets made up for the test.
    got = _counts(
        spark,
        ["Running in the rain, the RAIN!", "Don't   stop singing", "- love -", "night\nrivers\n\nroads", "Café", "!!!"],
    )
    assert got == [
        {266: 1.0, 2478: 2.0},
        {796: 1.0, 1451: 1.0, 2977: 1.0},
        {1240: 1.0, 3372: 1.0},
        {725: 1.0, 1715: 1.0, 1869: 1.0},
        {2286: 1.0},
        {3372: 1.0},
    ]


def test_bucket_of_single_terms(spark):
    df = spark.createDataFrame([("run",), ("",)], "t string")
    got = {r["t"]: r["bucket"] for r in FE.bucket_of(df, "t", 5000).collect()}
    assert got == {"run": 266, "": 3372}


def test_indices_sorted_and_counts_sum_to_stems(spark, sf001):
    df = spark.read.parquet(f"{sf001}/songs.parquet").where(F.col("lyrics").isNotNull())
    feats = FE.featurize(df, "lyrics", 512)
    bad = feats.where(
        (F.col("indices") != F.array_sort("indices"))
        | (F.size("indices") != F.size(F.array_distinct("indices")))
        | (F.aggregate("values", F.lit(0.0), lambda a, x: a + x) != F.size("stems"))
    )
    assert bad.count() == 0


def test_token_table_path_equals_array_path(spark, sf001):
    """Exploding, stemming, joining and regrouping per row gives the same
    vectors as stemming the arrays directly."""
    songs = spark.read.parquet(f"{sf001}/songs.parquet").select("song_id", "lyrics").dropDuplicates(["song_id"])
    songs = songs.withColumn("filtered", T.filtered_tokens("lyrics"))
    direct = FE.hash_term_counts(songs.withColumn("stems", stem_tokens("filtered")), "stems", 5000)
    direct = direct.where(F.size("stems") > 0).select("song_id", "indices", "values")

    numbered = ids.number_rows(songs, ["song_id"])
    table = tokens.explode_tokens(numbered, "filtered", ["song_id", "row_number"])
    table = table.withColumn("stem", F.element_at(stem_tokens(F.array("token")), 1))
    sentences = tokens.join_tokens(table, ["song_id", "row_number"], "stem", "pos")
    passages = tokens.group_passages(sentences, "song_id", "row_number", "sentence", size=1)
    via_table = FE.hash_term_counts(passages, "tokens", 5000).select("song_id", "indices", "values")

    assert direct.count() == via_table.count()
    assert direct.exceptAll(via_table).count() == 0


def test_default_feature_plan_has_no_shuffle(spark, sf001):
    df = spark.read.parquet(f"{sf001}/songs.parquet")
    plan = FE.featurize(df.select("song_id", "lyrics"), "lyrics", 5000)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
