"""The request stream equals batch scoring, across a stop and restart, and
incremental catalogue scoring equals scoring everything at once."""

from __future__ import annotations

import datetime as dt
import os
import random
from pathlib import Path

import pyarrow as pa

from genrecast.plans.catalog import assemble_track_text, score_track_texts
from genrecast.sources import models as store
from genrecast.streaming import catalog as C

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _write_file(spark, rows, schema, folder, name, mtime):
    tmp = f"{folder}/_stage_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/src", exist_ok=True)
    target = f"{folder}/src/{name}.parquet"
    os.rename(f"{tmp}/{part}", target)
    os.utime(target, (mtime, mtime))


def test_incremental_catalog_equals_full(spark, scratch, sf001):
    model = store.load_model_from_dir(spark, sf001, "genre_mlp_small")
    catalog = spark.createDataFrame([(1,), (2,), (3,)], "track_id long")
    schema = C.LINE_SCHEMA
    # Lyric lines made up for the test: a correction, a line of an unknown track.
    run1 = [(1, 1, "night rivers", None, T0), (1, 2, "roads", None, T0), (9, 1, "unknown track", None, T0)]
    run2 = [(2, 1, "the and of", None, T0 + dt.timedelta(days=1)), (1, 2, "running rain", None, T0 + dt.timedelta(days=1))]
    run3 = [(3, 1, None, None, T0 + dt.timedelta(days=2)), (2, 2, "blues", None, T0 + dt.timedelta(days=2))]
    for i, rows in enumerate((run1, run2, run3)):
        _write_file(spark, rows, schema, scratch, f"run{i}", 1_700_000_000 + i)
        q, scorer = C.score_catalog_incremental(
            spark, model, catalog, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
        )
        q.awaitTermination()
    got = scorer.scores()
    lines = spark.createDataFrame(run1 + run2 + run3, schema)
    texts = assemble_track_text(lines).join(catalog, "track_id", "left_semi")
    want = score_track_texts(texts.select("track_id", "text"), model)
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    progress = scorer.progress().orderBy("run").collect()
    assert [r["n_tracks_rescored"] for r in progress] == [1, 2, 2]
    assert progress[-1]["consumed_until"] == T0 + dt.timedelta(days=2)

    # A run that is repeated after a stop adds nothing to the result.
    before = scorer.scores().collect()
    scorer.add(scorer.history().where("run = 1").drop("run"), 1)
    assert sorted(scorer.scores().collect()) == sorted(before)
    assert scorer.progress().orderBy("run").collect() == progress

    # A new checkpoint reads everything again, here with another model, and its
    # scores replace those of the old stream, also after a stop.
    other = store.load_model_from_dir(spark, sf001, "genre_mlp_full")
    for stopped in (False, True):
        q, again = C.score_catalog_incremental(
            spark, other, catalog, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt2", files_per_run=3
        )
        q.awaitTermination()
        assert again.first_run == 3
        newer = score_track_texts(texts.select("track_id", "text"), other)
        assert again.scores().exceptAll(newer).count() == 0 and newer.exceptAll(again.scores()).count() == 0
    model = other

    # A track added after its lines arrived scores as in full scoring.
    grown = catalog.union(spark.createDataFrame([(9,)], "track_id long"))
    got = C.CatalogScorer(spark, grown, f"{scratch}/state").scores().where("track_id = 9")
    want = score_track_texts(assemble_track_text(lines).select("track_id", "text"), model).where("track_id = 9")
    assert got.count() == 1 and got.exceptAll(want).count() == 0


def test_state_of_a_small_catalog_has_few_partitions(spark, scratch, sf001):
    model = store.load_model_from_dir(spark, sf001, "genre_mlp_small")
    # A lyric line made up for the test.
    _write_file(spark, [(1, 1, "night rivers", None, T0)], C.LINE_SCHEMA, scratch, "run0", 1_700_000_000)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    catalog = spark.createDataFrame([(1,)], "track_id long")
    q, scorer = C.score_catalog_incremental(spark, model, catalog, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt")
    q.awaitTermination()
    assert scorer.scores().count() == 1
    assert len([p for p in Path(f"{scratch}/ckpt/state/0").iterdir() if p.name.isdigit()]) == C.MIN_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
