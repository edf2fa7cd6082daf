"""Request parsing and de-duplication, and catalogue track assembly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from genrecast.operators import scoring
from genrecast.plans.catalog import assemble_track_text

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_track_text_keeps_latest_delivery(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        (1, 2, "second", T0), (1, 1, "first", T0), (1, 1, "first", T0),
        (1, 3, "old", T0), (1, 3, None, later),
        (1, 4, "x", later), (1, 4, "y", later), (1, 4, None, later),
        (1, 5, "", T0),
        (2, 1, None, T0),
    ]
    df = spark.createDataFrame(rows, "track_id long, line_no int, text string, delivered_at timestamp").repartition(4)
    got = {r["track_id"]: (r["n_lines"], r["text"]) for r in assemble_track_text(df).collect()}
    assert got == {1: (4, "first\nsecond\ny\n"), 2: (0, None)}


def test_status_order(spark):
    df = spark.createDataFrame([(None,), ("　",), ("of the",), ("- -",), ("la",)], "t string")
    df = df.withColumn("f", F.filter(F.split(F.coalesce("t", F.lit("")), " "), lambda x: x != "of"))
    out = [r[0] for r in df.select(scoring.text_status("t", "f")).collect()]
    assert out[0] == "invalid" and out[1] == "blank" and out[4] == "ok"


def test_json_responses_keep_key_order_and_values(spark, sf001):
    from genrecast.plans import catalog
    from genrecast.vocabulary import GENRES

    responses = catalog.write_responses_json(spark, sf001).collect()
    scores = {r["track_id"]: r["probability"] for r in catalog.score_catalog_tracks(spark, sf001).collect() if r["status"] == "ok"}
    assert responses and len(responses) == len(scores)
    for r in responses:
        assert r["keys"] == ["id", *GENRES]
        assert r["probability"] == scores[r["id"]]
