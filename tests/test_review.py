"""Explaining, comparing and following the catalogue's genres, against scoring
everything again."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from genrecast.operators import scoring
from genrecast.operators.explanation import stem_effects
from genrecast.operators.features import bucket_of
from genrecast.operators.network import GenreModel, weight_count
from genrecast.plans import catalog, review


def small_model(seed: int, width: int = 12, **settings) -> GenreModel:
    layers = (width, 5, 4, 3)
    return GenreModel(layers, np.random.default_rng(seed).normal(size=weight_count(layers)), ("pop", "jazz", "folk"), **settings)


@pytest.fixture()
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_effects_equal_scoring_without_each_stem(spark, tiny_batches):
    model, draw = small_model(1), random.Random(1)
    texts = {i: draw.choices(["", "river", "road", "night", "rain", "sun", "moon", "é"], k=draw.randint(1, 30)) for i in range(30)}
    texts |= {100: [], 101: None, 102: ["night"]}
    rows = spark.createDataFrame(list(texts.items()), "id long, stems array<string>").repartition(3)
    found = stem_effects(rows, "stems", model, ["id"]).collect()
    n = {(i, stem): k for i, stems in texts.items() for stem, k in Counter(stems or []).items()}
    assert {(r["id"], r["stem"]): r["n"] for r in found} == n
    left = [(i, stem, [s for s in texts[i] if s != stem]) for i, stem in n]
    frame = spark.createDataFrame(left, "id long, stem string, stems array<string>")
    again = {(r["id"], r["stem"]): r["probability"] for r in scoring.score_stems(frame, "stems", model).collect()}
    whole = {r["id"]: r["probability"] for r in scoring.score_stems(rows, "stems", model).collect()}
    for r in found:
        assert r["top_probability"] == max(whole[r["id"]]) == whole[r["id"]][r["top_index"]]
        assert r["probability_without"] == pytest.approx(again[r["id"], r["stem"]][r["top_index"]], abs=1e-12)
    stems = spark.createDataFrame([(s,) for s in {stem for _, stem in n}], "stem string")
    bucket = {r["stem"]: r["bucket"] for r in bucket_of(stems, "stem", 12).collect()}
    same = {}
    for r in found:
        assert same.setdefault((r["id"], r["n"], bucket[r["stem"]]), r["probability_without"]) == r["probability_without"]


def test_comparing_models(spark, sf0001):
    ours, theirs = small_model(1), small_model(2, width=9)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["night rivers", "rain", "the", " ", None, "jazz jazz sun"])], "id int, text string")
    one = {r["id"]: r for r in review.compare_models(rows, "text", ours, theirs).collect()}
    other = {r["id"]: r for r in review.compare_models(rows, "text", theirs, ours).collect()}
    alone = {r["id"]: r for r in scoring.with_top_class(scoring.score_text(rows, "text", theirs), theirs).collect()}
    for i, r in one.items():
        assert (r["old_class"], r["old_probability"], r["changed"]) == (other[i]["new_class"], other[i]["new_probability"], other[i]["changed"])
        assert (r["status"], r["new_class"], r["new_probability"]) == (alone[i]["status"], alone[i]["top_class"], alone[i]["top_probability"])
        assert r["changed"] == (None if r["status"] != "ok" else r["old_class"] != r["new_class"])
    assert review.compare_models(rows, "text", ours, ours).where("changed").count() == 0
    with pytest.raises(ValueError):
        review.compare_models(rows, "text", ours, small_model(1, stop_words=("yeah",)))
    tracks = review.compare_saved_models(spark, sf0001)
    assert tracks.count() == spark.read.parquet(f"{sf0001}/catalog_tracks.parquet").count()


def test_score_changes_equal_scoring_each_day(spark, sf0001, scratch):
    """Lines made up for the test arrive over days, late, twice, and corrected."""
    draw, start = random.Random(3), dt.datetime(2026, 3, 1, 5)
    words = ["night rivers", "jazz in the rain", "the", "", None, "sunny roads home", "blue moon", "dancing fire"]
    lines = [
        (draw.randint(1, 12), draw.randint(1, 4), draw.choice(words), start + dt.timedelta(hours=draw.randint(0, 150)))
        for _ in range(150)
    ]
    lines += lines[:20]
    spark.createDataFrame(lines, "track_id long, line_no int, text string, delivered_at timestamp").write.parquet(f"{scratch}/lyric_lines.parquet")
    spark.range(1, 12).withColumnRenamed("id", "track_id").write.parquet(f"{scratch}/catalog_tracks.parquet")
    for name in ("mlp_models", "mlp_weights"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    found = {(r["track_id"], r["run_date"]): r for r in review.catalog_score_changes(spark, scratch).collect()}
    model = review.saved_model(spark, scratch)

    def state(track, day):
        last = {}
        for _, no, text, at in sorted((x for x in lines if x[0] == track and x[3].date() <= day), key=lambda x: (x[3], x[2] is not None, x[2] or "")):
            last[no] = text
        return last

    runs = sorted({(track, at.date()) for track, _, _, at in lines if track < 12})
    kept = {run: [text for _, text in sorted(state(*run).items()) if text is not None] for run in runs}
    frame = spark.createDataFrame([(*run, "\n".join(text) if text else None) for run, text in kept.items()], "track_id long, day date, text string")
    top = {(r["track_id"], r["day"]): r["top_class"] for r in scoring.with_top_class(scoring.score_text(frame, "text", model), model).collect()}
    expected = {}
    for before, after in zip(runs, runs[1:]):
        if before[0] == after[0] and top[before] != top[after]:
            old, new = state(*before), state(*after)
            changes = [(no, old.get(no), new[no]) for no in sorted(new) if old.get(no) != new[no]]
            expected[after] = (top[before], top[after], changes)
    assert expected
    assert {run: (r["old_class"], r["new_class"], [tuple(c) for c in r["changed_lines"]]) for run, r in found.items()} == expected
    final = {r["track_id"]: r["top_class"] for r in catalog.score_catalog_tracks(spark, scratch).collect()}
    for track, day in found:
        if day == max(d for t, d in found if t == track):
            assert found[track, day]["new_class"] == final[track]


def test_explained_tracks_are_the_scored_ones(spark, sf0001):
    effects = review.explain_track_genres(spark, sf0001).groupBy("track_id").agg(F.sum("n").alias("n"), F.first("top_class").alias("explained"))
    scores = catalog.score_catalog_tracks(spark, sf0001).where("status = 'ok'")
    assert effects.count() == scores.count() == effects.join(scores, "track_id").where("explained = top_class").count()
