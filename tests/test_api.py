"""DataFrame-level helpers: blank filter, scoring shape, split, predict and
pipeline fitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.operators import scoring, stages
from genrecast.plans.models import utc_week
from genrecast.sources import models as store


def test_predict_dispatch_and_pipeline_fit(spark, sf001):
    model = store.load_model_from_dir(spark, sf001, "genre_mlp_small")
    songs = spark.read.parquet(f"{sf001}/songs.parquet").select("song_id", "genre", "lyrics")
    by_text = scoring.predict(model, songs, text_col="lyrics")
    assert {"status", "probability", "prediction"} <= set(by_text.columns)
    labelled = songs.withColumn("label", T.encode_labels("genre"))
    fitted = stages.fit_text_classifier(labelled, num_features=128, hidden=(4,), max_iter=3)
    out = scoring.predict(fitted, stages.usable_for_fit(labelled))
    assert out.where(F.col("prediction").isNull()).count() == 0


def test_weeks_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Monday 2025-01-06, one hour after midnight in UTC, is still Sunday in New York.
        week = spark.sql("SELECT timestamp'2025-01-06 01:00:00Z' AS t").select(utc_week("t").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert week == 1736121600
