"""Text steps on hand-worked cases, and agreement with Spark ML's stages."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.porter2 import stem
from genrecast.functions.stemming import stem_tokens
from genrecast.vocabulary import ENGLISH_STOP_WORDS

# Lyric snippets made up for the test.
CASES = [
    ("Running in the rain, the RAIN!", "Running in the rain the RAIN", ["running", "rain", "rain"], ["run", "rain", "rain"]),
    ("Don't   stop singing", "Dont stop singing", ["dont", "stop", "singing"], ["dont", "stop", "sing"]),
    ("- love -", " love ", ["", "love"], ["", "love"]),
    ("night\nrivers\n\nroads", "night\nrivers roads", ["night", "rivers", "roads"], ["night", "river", "road"]),
    ("Café", "Caf", ["caf"], ["caf"]),
    ("!!!", "", [""], [""]),
    ("! !", " ", [], []),
    ("It's we're", "Its were", [], []),
    (None, None, None, None),
]


def test_text_chain(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, value string")
    out = df.select(
        "i",
        T.clean_text("value").alias("clean"),
        T.filtered_tokens("value").alias("filtered"),
        stem_tokens(T.filtered_tokens("value")).alias("stems"),
    ).orderBy("i").collect()
    for row, (_, clean, filtered, stems) in zip(out, CASES):
        assert row["clean"] == clean
        assert row["filtered"] == filtered
        assert row["stems"] == stems


def test_tokenize_edges(spark):
    df = spark.createDataFrame([("",), (" ",), (" love ",), ("a b",), ("A\tB\n",), (None,)], "c string")
    got = [r[0] for r in df.select(T.tokenize("c")).collect()]
    assert got == [[""], [], ["", "love"], ["a", "b"], ["a", "b"], None]


def test_cast_year(spark):
    vals = ["1999", " 1999 ", "1999.0", "1999.7", "99", "1999-05-11", "unknown", ".5", "", None, "99999999999", "+12", "1999\n"]
    want = [1999, 1999, 1999, 1999, 99, None, None, None, None, None, None, 12, 1999]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, y string")
    got = [r[0] for r in df.orderBy("i").select(T.cast_year("y")).collect()]
    assert got == want


def test_encode_labels(spark):
    vals = [" Rock ", "ROCK", "\trock\n", "Hip Hop", "hip-hop", "hiphop", "hip  hop", "metal", "", None, "pop", "folk", "rock "]
    want = [5, 5, 5, 6, -1, -1, -1, -1, -1, -1, 0, 7, -1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, g string")
    got = [r[0] for r in df.orderBy("i").select(T.encode_labels("g")).collect()]
    assert got == want


def test_visible_text(spark):
    vals = [None, "", " \t\n", " 　 ﻿", "​", ".", "a"]
    want = [False, False, False, False, True, True, True]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(T.has_visible_text("t")).collect()]
    assert got == want


def test_stop_words_are_spark_defaults():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_native_tokens_match_spark_ml_stages(spark, sf001):
    songs = spark.read.parquet(f"{sf001}/songs.parquet").where(F.col("lyrics").isNotNull())
    cleaned = songs.select("song_id", T.clean_text("lyrics").alias("clean"))
    ml = Tokenizer(inputCol="clean", outputCol="ml_words").transform(cleaned)
    ml = StopWordsRemover(inputCol="ml_words", outputCol="ml_filtered").transform(ml)
    ours = ml.withColumn("words", T.tokenize("clean")).withColumn("filtered", T.remove_stop_words("words"))
    rows = ours.select("words", "ml_words", "filtered", "ml_filtered").collect()
    assert rows
    assert all(r["words"] == r["ml_words"] and r["filtered"] == r["ml_filtered"] for r in rows)


@pytest.mark.parametrize(
    "word,expected",
    [
        ("caresses", "caress"), ("ponies", "poni"), ("ties", "tie"), ("gaps", "gap"), ("gas", "gas"),
        ("hopping", "hop"), ("hoping", "hope"), ("agreed", "agre"), ("feed", "feed"), ("sing", "sing"),
        ("cry", "cri"), ("say", "say"), ("relational", "relat"), ("consignment", "consign"),
        ("generously", "generous"), ("skies", "sky"), ("dying", "die"), ("news", "news"),
        ("succeed", "succeed"), ("running", "run"), ("singing", "sing"), ("", ""), ("by", "by"),
        ("1999", "1999"), ("consolatory", "consolatori"), ("conspiracy", "conspiraci"),
        ("constable", "constabl"), ("consolingly", "consol"), ("conspicuously", "conspicu"),
        ("arsenal", "arsenal"), ("communism", "communism"), ("generate", "generat"), ("inning", "inning"),
        ("outing", "outing"), ("proceed", "proceed"), ("early", "earli"), ("yelling", "yell"),
        ("sayings", "say"), ("abilities", "abil"), ("hopeful", "hope"), ("happiness", "happi"),
        ("knightly", "knight"), ("controllable", "control"), ("agreement", "agreement"), ("national", "nation"),
        ("generalization", "general"), ("fluently", "fluentli"), ("dies", "die"), ("tied", "tie"), ("cries", "cri"),
        ("beautiful", "beauti"), ("loving", "love"), ("dancing", "danc"), ("feelings", "feel"), ("crying", "cri"),
        ("happily", "happili"), ("baby", "babi"), ("day", "day"), ("eyes", "eye"), ("going", "go"),
        ("nothing", "noth"), ("everything", "everyth"), ("believe", "believ"), ("remember", "rememb"),
        ("hopelessness", "hopeless"), ("emotional", "emot"), ("organization", "organ"), ("conditional", "condit"),
        ("electrical", "electr"), ("sensitivity", "sensit"), ("replacement", "replac"), ("communication", "communic"),
        ("skating", "skate"), ("skis", "ski"), ("lying", "lie"), ("proceeding", "proceed"), ("herrings", "herring"),
        ("yellow", "yellow"), ("playing", "play"), ("enjoyed", "enjoy"),
    ],
)
def test_porter2(word, expected):
    assert stem(word) == expected


def test_stem_udf_keeps_shape(spark):
    df = spark.createDataFrame(
        [(1, ["running", "running", ""]), (2, None), (3, []), (4, ["skies"])], "i int, t array<string>"
    ).repartition(3)
    got = {r["i"]: r["s"] for r in df.select("i", stem_tokens("t").alias("s")).collect()}
    assert got == {1: ["run", "run", ""], 2: None, 3: [], 4: ["sky"]}
