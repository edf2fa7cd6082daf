"""What happens when a save stops half-way or is repeated, and on workers without the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.ml import Pipeline

from genrecast.operators.stages import LyricsCleaner
from genrecast.session import new_version
from genrecast.sources import models as store
from genrecast.sources.responses import read_responses_json, write_responses_json

ALONE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from genrecast.session import ship_package
from genrecast.operators.features import featurize
ship_package(spark)
print("rows", featurize(spark.createDataFrame([("running rivers",)], "lyrics string"), "lyrics", 16).count())
"""


def test_previous_model_loads_after_an_interrupted_save(spark, sf0001, scratch):
    model = store.load_model_from_dir(spark, sf0001, "genre_mlp_small")
    store.save_model(spark, model, scratch)
    _, weights = store.model_tables(spark, model)
    weights.limit(10).write.parquet(f"{new_version(scratch)}/weights")
    assert (store.load_model(spark, scratch).weights == model.weights).all()


def test_previous_pipeline_loads_after_an_interrupted_save(spark, scratch):
    fitted = Pipeline(stages=[LyricsCleaner(inputCol="text", outputCol="kept")]).fit(spark.range(1))
    store.save_pipeline(fitted, scratch)
    # The next save stopped after its first file.
    spark.range(1).selectExpr("'{}' AS value").write.text(f"{new_version(scratch)}/metadata")
    assert store.load_pipeline(spark, scratch).stages[0].getOutputCol() == "kept"


def test_saving_again_leaves_only_the_new_model(spark, sf0001, scratch):
    small, full = (store.load_model_from_dir(spark, sf0001, f"genre_mlp_{size}") for size in ("small", "full"))
    someone_elses = f"{scratch}/notes"
    os.mkdir(someone_elses)
    store.save_model(spark, full, scratch)
    store.save_model(spark, small, scratch)
    assert sorted(name[:8] for name in os.listdir(scratch)) == ["notes", "version="]
    assert store.load_model(spark, scratch).layers == small.layers
    with pytest.raises(ValueError):
        store.load_model(spark, someone_elses)


def test_workers_get_the_package(scratch):
    root = str(Path(store.__file__).parents[2])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", ALONE, root], cwd=scratch, env=env, capture_output=True, text=True, timeout=120)
    assert "rows 1" in run.stdout, run.stderr[-2000:]


def test_readers_find_only_the_newest_responses(spark, scratch):
    for number in (1, 2):
        rows = spark.createDataFrame([(number, [0.25, 0.75])], "id long, probability array<double>")
        write_responses_json(rows, "id", ["a", "b"], scratch)
    # Plain readers find the rows too.
    assert spark.read.json(scratch).count() == 1
    assert [tuple(r) for r in read_responses_json(spark, scratch, ["a", "b"]).collect()] == [(2, ["id", "a", "b"], [0.25, 0.75])]
