"""Row numbering, ids, sentences and passages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genrecast.operators import ids, tokens


def test_number_rows_gap_free_and_partition_independent(spark, odd):
    songs = spark.read.parquet(f"{odd}/songs.parquet").select("song_id", "lyrics")
    n = songs.count()
    results = []
    for parts in (1, 7):
        numbered = ids.number_rows(songs.repartition(parts), ["song_id"], num_partitions=5)
        rows = numbered.select("song_id", "row_number").collect()
        assert sorted(r["row_number"] for r in rows) == list(range(1, n + 1))
        by_number = sorted(rows, key=lambda r: r["row_number"])
        assert [r["song_id"] for r in by_number] == sorted(r["song_id"] for r in rows)
        results.append(sorted((r["song_id"], r["row_number"]) for r in rows))
    assert results[0] == results[1]


def test_number_rows_splits_a_hot_key(spark):
    df = spark.range(3000).select(F.lit(7).alias("k"), F.col("id"))
    numbered = ids.number_rows(df, ["k"], num_partitions=4)
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1
    assert sorted(r["row_number"] for r in numbered.collect()) == list(range(1, 3001))


def test_ensure_id(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "t string").repartition(2)
    with_id = ids.ensure_id(df)
    assert with_id.select("id").distinct().count() == 3
    kept = spark.createDataFrame([(5, "x"), (5, "y")], "id long, t string")
    assert ids.ensure_id(kept) is kept


def test_passages_follow_global_numbering(spark):
    # Sentences made up for the test.
    sentences = spark.createDataFrame(
        [("a", 1, 0.0, "run rain"), ("a", 2, 0.0, "rain"), ("a", 3, 0.0, "love"), ("b", 4, 1.0, "night"), ("b", 5, 1.0, "road")],
        "id string, rowNumber long, label double, stemmedSentence string",
    )
    got = tokens.group_passages(sentences, "id", "rowNumber", "stemmedSentence", size=2, label_col="label")
    rows = sorted((r["id"], r["block"], r["label"], r["tokens"]) for r in got.collect())
    assert rows == [
        ("a", 1, 0.0, ["run", "rain", "rain"]),
        ("a", 2, 0.0, ["love"]),
        ("b", 2, 1.0, ["night"]),
        ("b", 3, 1.0, ["road"]),
    ]
    assert tokens.group_passages(sentences, "id", "rowNumber", "stemmedSentence", size=1).count() == 5
    with pytest.raises(ValueError):
        tokens.group_passages(sentences, "id", "rowNumber", "stemmedSentence", size=0)


def test_explode_and_join_tokens_round_trip(spark):
    df = spark.createDataFrame([(1, ["b", "", "a"]), (2, []), (3, None)], "k int, toks array<string>")
    table = tokens.explode_tokens(df, "toks", ["k"])
    assert sorted((r["k"], r["pos"], r["token"]) for r in table.collect()) == [(1, 0, "b"), (1, 1, ""), (1, 2, "a")]
    joined = tokens.join_tokens(table, ["k"])
    assert [(r["k"], r["sentence"]) for r in joined.collect()] == [(1, "b  a")]
