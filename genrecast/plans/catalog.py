"""Jobs over the track catalogue and its lyric lines.

Lines arrive out of order, twice, or corrected later. A track's text keeps
the latest delivery of each line; the latest is chosen per (track, line)
with a partial max aggregation, so a prolific track never sorts its lines
in one task before the final per-track assembly (one row per track is the
output itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.operators import features as FE
from genrecast.operators import ids, scoring, tokens
from genrecast.operators.network import GenreModel, score_features
from genrecast.plans.common import SMALL_MODEL, table
from genrecast.plans.models import saved_model
from genrecast.session import replace_output, work_dir
from genrecast.sources import responses

PASSAGE_SIZE = 4
CATALOG_WIDTH = 512

SCORE_COLUMNS = "track_id bigint, status string, probability array<double>, top_class string, top_probability double"


def assemble_track_text(lines: DataFrame) -> DataFrame:
    """One row per track: ``n_lines`` kept non-null lines and ``text``, the
    lines in line order joined with LF (null when none remain).

    For each (track, line) the latest delivery wins; among deliveries at the
    same time the greatest text, a null text counting lowest.
    """
    latest = lines.groupBy("track_id", "line_no").agg(
        F.max(F.struct("delivered_at", F.col("text").isNotNull().alias("has_text"), "text")).alias("m")
    )
    kept = latest.select("track_id", "line_no", F.col("m.text").alias("text"))
    parts = F.array_sort(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("line_no", "text"))))
    per_track = kept.groupBy("track_id").agg(F.count("text").cast("int").alias("n_lines"), parts.alias("parts"))
    return per_track.select(
        "track_id",
        "n_lines",
        F.when(F.col("n_lines") > 0, F.array_join(F.transform("parts", lambda x: x["text"]), "\n")).alias("text"),
    )


def track_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's full lyrics from its latest line deliveries."""
    lines = table(spark, tables_dir, "lyric_lines").select("track_id", "line_no", "text", "delivered_at")
    return assemble_track_text(lines)


TRACK_TEXT_SQL = """
WITH ranked AS (
  SELECT track_id, line_no, text,
         row_number() OVER (PARTITION BY track_id, line_no ORDER BY delivered_at DESC, text DESC NULLS LAST) AS rn
  FROM lyric_lines)
SELECT track_id, CAST(count(text) AS INTEGER) AS n_lines,
       CASE WHEN count(text) > 0 THEN string_agg(text, chr(10) ORDER BY line_no) END AS text
FROM ranked WHERE rn = 1 GROUP BY track_id
"""


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lyric line with a gap-free global row number, in order of
    track, line, delivery time, then text (null first)."""
    lines = table(spark, tables_dir, "lyric_lines").select("track_id", "line_no", "text", "delivered_at")
    order = [F.col("track_id"), F.col("line_no"), F.col("delivered_at"), F.col("text").asc_nulls_first()]
    return ids.number_rows(lines, order)


def _line_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = FE.with_stems(numbered_lines(spark, tables_dir), "text")
    return lines.withColumn("sentence", tokens.sentence_of("stems"))


def join_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lyric line as one sentence of its stems, keyed by row number."""
    return _line_sentences(spark, tables_dir).where(F.col("sentence").isNotNull()).select(
        "track_id", "line_no", "row_number", "sentence"
    )


def explode_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table of the lyric lines: one row per kept token occurrence."""
    lines = numbered_lines(spark, tables_dir).withColumn("filtered", T.filtered_tokens("text"))
    lines = lines.withColumn("label", F.lit(-1.0))
    return tokens.explode_tokens(lines, "filtered", ["track_id", "row_number", "label"])


def line_passages(spark: SparkSession, tables_dir: str, size: int = PASSAGE_SIZE) -> DataFrame:
    """Passages of ``size`` consecutive numbered lines with their stems."""
    sentences = _line_sentences(spark, tables_dir)
    return tokens.group_passages(sentences, "track_id", "row_number", "sentence", size)


def group_passages(spark: SparkSession, tables_dir: str, size: int = PASSAGE_SIZE) -> DataFrame:
    """Passages of four consecutive lyric lines and their stems."""
    return line_passages(spark, tables_dir, size).select("track_id", "block", F.lit(-1.0).alias("label"), "tokens")


def featurize_line_passages(spark: SparkSession, tables_dir: str, width: int = CATALOG_WIDTH) -> DataFrame:
    """Sparse term counts of every four-line passage."""
    passages = line_passages(spark, tables_dir)
    return FE.hash_term_counts(passages, "tokens", width).select("track_id", "block", "indices", "values")


def score_line_passages(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Genre probabilities and top genre of every four-line passage."""
    model = saved_model(spark, tables_dir, name)
    passages = FE.hash_term_counts(line_passages(spark, tables_dir), "tokens", model.num_features)
    scored = score_features(passages, model)
    return scoring.with_top_class(scored, model).select("track_id", "block", "probability", "top_class")


def featurize_catalog_tracks(spark: SparkSession, tables_dir: str, width: int = CATALOG_WIDTH) -> DataFrame:
    """Sparse term counts of each track's assembled lyrics."""
    texts = track_text(spark, tables_dir).where(F.col("text").isNotNull()).select("track_id", "text")
    stems = FE.with_stems(texts, "text").where(F.size("stems") > 0)
    return FE.hash_term_counts(stems, "stems", width).select("track_id", "indices", "values")


def catalog_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue track with its assembled lyrics, null without lines; lines
    of unknown tracks are ignored."""
    catalog = table(spark, tables_dir, "catalog_tracks").select("track_id")
    return catalog.join(track_text(spark, tables_dir).select("track_id", "text"), "track_id", "left")


def catalog_scores(spark: SparkSession, tables_dir: str, model: GenreModel) -> DataFrame:
    """Score every catalogue track's assembled lyrics; tracks without lines
    are invalid."""
    return score_track_texts(catalog_texts(spark, tables_dir), model)


def score_track_texts(tracks: DataFrame, model: GenreModel) -> DataFrame:
    """Scores of (track_id, text) rows in the score-table shape."""
    scored = scoring.with_top_class(scoring.score_text(tracks, "text", model), model)
    return scored.select("track_id", "status", "probability", "top_class", "top_probability")


def score_catalog_tracks(
    spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL, out_dir: str | None = None
) -> DataFrame:
    """Batch entry point: score every catalogue track with a saved model and
    write one JSON response per track under ``out_dir``, in place of the last ones.

    Returns the written responses read back.
    """
    model = saved_model(spark, tables_dir, name)
    scores = catalog_scores(spark, tables_dir, model)
    written = replace_output(spark, out_dir or work_dir(spark, "catalog-scores"), scores.write.json)
    return spark.read.schema(SCORE_COLUMNS).json(written)


def catalog_top_class_counts(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Catalogue tracks per predicted genre, unscorable ones per status."""
    model = saved_model(spark, tables_dir, name)
    scores = catalog_scores(spark, tables_dir, model)
    return scores.groupBy("status", "top_class").agg(F.count(F.lit(1)).alias("n_tracks"))


def write_responses_json(
    spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON object of genre probabilities per scorable track
    (``id`` first, then the classes in vocabulary order) and read it back
    as id, keys in written order, and the probabilities in that order."""
    model = saved_model(spark, tables_dir, name)
    out_dir = out_dir or work_dir(spark, "responses")
    ok = catalog_scores(spark, tables_dir, model).where(F.col("status") == "ok")
    responses.write_responses_json(ok, "track_id", model.labels, out_dir)
    return responses.read_responses_json(spark, out_dir, model.labels)
