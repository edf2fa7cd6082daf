"""Keep catalogue genre scores current as lyric lines arrive.

Lyric-line files are consumed as a stream, one micro-batch per run:

1. per track, a keyed state holds the latest delivery of each line (latest
   ``delivered_at``, ties to the greatest text, null lowest). A run updates
   only the tracks that received lines and emits their re-assembled lyrics,
   so no run re-reads earlier lines: the state store (RocksDB on a cluster)
   serves exactly the touched keys;
2. the emitted tracks are scored row-locally with the broadcast model;
3. the scores are added to the score table under the run's number, with the
   latest delivery time consumed. A track's newest run is its current score.

The table is only ever added to, so a stop at any moment loses nothing. The
stream checkpoint holds the consumed files and the per-track state: a stopped
job resumes after the last completed run, and a run that is repeated adds equal
rows, which count once. A stream with a new checkpoint continues the numbers of
the runs before it, so its scores are the newer ones. The final scores do not
depend on how runs are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from genrecast.operators import scoring
from genrecast.operators.network import GenreModel
from genrecast.session import exists

LINE_SCHEMA = StructType([
    StructField("track_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("text", StringType()),
    StructField("section", StringType()),
    StructField("delivered_at", TimestampType()),
])

_STATE_SCHEMA = StructType([
    StructField("line_nos", ArrayType(IntegerType())),
    StructField("delivered", ArrayType(LongType())),
    StructField("texts", ArrayType(StringType())),
])

_TEXT_SCHEMA = StructType([
    StructField("track_id", LongType()),
    StructField("text", StringType()),
    StructField("consumed_until", LongType()),
])

SCORE_SCHEMA = (
    "track_id bigint, status string, probability array<double>, top_class string, top_probability double, "
    "consumed_until timestamp, first_run bigint, run bigint"
)
SCORES = ("status", "probability", "top_class", "top_probability")

# Every run opens and saves each partition of the state, however few lines arrive.
TRACKS_PER_PARTITION = 50_000
MIN_PARTITIONS = 4
_PARTITIONS = "spark.sql.shuffle.partitions"


def _update_track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # Per line number: delivery time, whether it has a text, the text.
    latest = {}
    if state.exists:
        latest = {no: (at, text is not None, text or "") for no, at, text in zip(*state.get)}
    until = None
    for batch in batches:
        for no, at, text in zip(batch["line_no"].tolist(), batch["delivered"].tolist(), batch["text"].tolist()):
            line = (at, text is not None, text or "")
            latest[no] = max(latest.get(no, line), line)
            until = at if until is None else max(until, at)
    lines = sorted(latest.items())
    texts = [text if has_text else None for _, (_, has_text, text) in lines]
    state.update(([no for no, _ in lines], [line[0] for _, line in lines], texts))
    kept = [text for text in texts if text is not None]
    yield pd.DataFrame({"track_id": [key[0]], "text": ["\n".join(kept) if kept else None], "consumed_until": [until]})


def updated_track_texts(lines: DataFrame) -> DataFrame:
    """Streaming: the re-assembled lyrics of every track that received lines
    in a run, from the latest delivery of each of its lines. Tracks that are
    not in the catalogue yet count too, as they may be added later."""
    lines = lines.select("track_id", "line_no", "text", F.unix_micros("delivered_at").alias("delivered"))
    texts = lines.groupBy("track_id").applyInPandasWithState(
        _update_track, _TEXT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return texts.withColumn("consumed_until", F.timestamp_micros("consumed_until"))


def scored_updates(texts: DataFrame, model: GenreModel) -> DataFrame:
    """Score emitted track texts, carrying the run's latest delivery time."""
    scored = scoring.with_top_class(scoring.score_text(texts, "text", model), model)
    return scored.select("track_id", "status", "probability", "top_class", "top_probability", "consumed_until")


class CatalogScorer:
    """The score table of incremental catalogue scoring: every run's scores."""

    def __init__(self, spark: SparkSession, catalog: DataFrame, state_dir: str):
        self.spark = spark
        self.catalog = catalog.select("track_id").distinct()
        self.scores_path = f"{state_dir.rstrip('/')}/scores"
        self.first_run = 0

    def history(self) -> DataFrame:
        """Scores of all runs, also of tracks outside the catalogue."""
        return self.spark.read.schema(SCORE_SCHEMA).parquet(self.scores_path)

    def scores(self) -> DataFrame:
        """The current scores of the catalogue's tracks."""
        known = self.history().join(self.catalog, "track_id", "left_semi")
        newest = known.groupBy("track_id").agg(F.max_by(F.struct(*SCORES), "run").alias("newest"))
        return newest.select("track_id", "newest.*")

    def progress(self) -> DataFrame:
        """One row per completed run: latest delivery consumed, and tracks of
        the catalogue that were rescored."""
        tracks = self.history().groupBy("run", "track_id").agg(F.max("consumed_until").alias("consumed_until"))
        return tracks.join(self.catalog.withColumn("known", F.lit(1)), "track_id", "left").groupBy("run").agg(
            F.max("consumed_until").alias("consumed_until"), F.count("known").alias("n_tracks_rescored")
        )

    def continue_runs(self, new_stream: bool) -> None:
        """Number the runs of a new stream after all earlier ones, and those of a
        resumed stream as before."""
        last = self.history().agg(F.max("run").alias("run"), F.max("first_run").alias("first")).first()
        if last["run"] is not None:
            self.first_run = last["run"] + 1 if new_stream else last["first"]

    def add(self, fresh: DataFrame, run: int) -> None:
        """Add the scores of a run, counted from the start of its stream."""
        numbered = fresh.withColumn("first_run", F.lit(self.first_run).cast("long")).withColumn("run", F.lit(self.first_run + run))
        numbered.write.mode("append").partitionBy("run").parquet(self.scores_path)

    def ensure_table(self) -> None:
        """Make the score table readable before the first run."""
        self.spark.createDataFrame([], SCORE_SCHEMA).write.mode("append").partitionBy("run").parquet(self.scores_path)


def score_catalog_incremental(
    spark: SparkSession,
    model: GenreModel,
    catalog: DataFrame,
    lines_source: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_run: int = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, CatalogScorer]:
    """Start the incremental scoring stream over lyric-line files.

    With one file per day of deliveries and ``files_per_run=1``, each run
    consumes one day. A new stream gets as many state partitions as the catalogue's
    size asks for; a resumed one keeps its number.
    """
    scorer = CatalogScorer(spark, catalog, state_dir)
    scorer.ensure_table()
    scorer.continue_runs(new_stream=not exists(spark, f"{checkpoint_dir.rstrip('/')}/metadata"))
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_run).parquet(lines_source)
    updates = scored_updates(updated_track_texts(lines), model)
    writer = updates.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(scorer.add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    usual = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, max(MIN_PARTITIONS, catalog.count() // TRACKS_PER_PARTITION))
    try:
        return writer.start(), scorer
    finally:
        spark.conf.set(_PARTITIONS, usual)
