"""Jobs that help people judge the catalogue's genres: why a track got its genre,
what another model would say, and when and through which lines a genre changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.operators import scoring
from genrecast.operators.explanation import stem_effects
from genrecast.operators.network import GenreModel
from genrecast.plans.catalog import catalog_texts
from genrecast.plans.common import SMALL_MODEL, table
from genrecast.plans.models import saved_model

FULL_MODEL = "genre_mlp_full"


def explain_track_genres(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """How each word stem of a track moves its predicted genre: the genre's
    probability with and without all occurrences of the stem. A stem speaks for
    the genre where the probability without it is lower."""
    model = saved_model(spark, tables_dir, name)
    stems = scoring.with_status_and_stems(catalog_texts(spark, tables_dir), "text", model.stop_words)
    effects = stem_effects(stems, "stems", model, ["track_id"])
    return effects.select(
        "track_id", "stem", "n", T.label_name("top_index", model.labels).alias("top_class"), "top_probability", "probability_without"
    )


def compare_models(texts: DataFrame, text_col: str, old: GenreModel, new: GenreModel) -> DataFrame:
    """Replace the text column by its status and both models' top class and
    probability, and whether the classes differ by name.

    The text is cleaned and stemmed once for both; only hashing and scoring are
    done per model. So both must have been trained without the same stop words.
    """
    if set(old.stop_words) != set(new.stop_words):
        raise ValueError(f"models {old.name} and {new.name} were trained without different stop words")
    out = scoring.with_status_and_stems(texts, text_col, old.stop_words, stems_col="__stems")
    for side, model in (("old", old), ("new", new)):
        out = scoring.score_stems(out, "__stems", model, "__probability", "__prediction")
        out = out.withColumn(f"{side}_class", T.label_name("__prediction", model.labels))
        out = out.withColumn(f"{side}_probability", F.array_max("__probability")).drop("__probability", "__prediction")
    return out.drop("__stems").withColumn("changed", F.col("old_class") != F.col("new_class"))


def compare_saved_models(
    spark: SparkSession, tables_dir: str, old: str = SMALL_MODEL, new: str = FULL_MODEL
) -> DataFrame:
    """Which catalogue tracks would get another genre if the model ``new``
    replaced the model ``old``."""
    return compare_models(
        catalog_texts(spark, tables_dir), "text", saved_model(spark, tables_dir, old), saved_model(spark, tables_dir, new)
    )


def utc_date(time_col: str) -> Column:
    """A time's day in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(time_col, F.current_timezone()))


def line_history(lines: DataFrame) -> DataFrame:
    """One row per track with the latest delivery of each line on each day, in
    ``deliveries``, sorted by line and time: (line_no, delivered_at, has_text,
    text, day). Repeated deliveries are folded before they are shuffled."""
    latest = lines.groupBy("track_id", "line_no", utc_date("delivered_at").alias("day")).agg(
        F.max(F.struct("delivered_at", F.col("text").isNotNull().alias("has_text"), "text")).alias("last")
    )
    return latest.groupBy("track_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "last.delivered_at", "last.has_text", "last.text", "day"))).alias("deliveries")
    )


def lines_on(day: Column) -> Column:
    """The lines of a track as they stood at the end of a day: for each line that
    had arrived, its latest delivery."""
    def last_of_each(known: Column) -> Column:
        return F.filter(known, lambda x, i: ~F.coalesce(F.get(known, i + 1)["line_no"] == x["line_no"], F.lit(False)))

    return F.transform(F.array(F.filter("deliveries", lambda x: x["day"] <= day)), last_of_each)[0]


def changed_lines(before: Column, after: Column) -> Column:
    """The lines whose text differs between two states, in line order."""
    def texts(lines: Column) -> Column:
        return F.map_from_arrays(F.transform(lines, lambda x: x["line_no"]), F.transform(lines, lambda x: x["text"]))

    old, new = texts(before), texts(after)
    lines = F.array_sort(F.map_keys(new))
    pairs = F.transform(lines, lambda no: F.struct(
        no.alias("line_no"), F.try_element_at(old, no).alias("old_text"), F.try_element_at(new, no).alias("new_text")
    ))
    return F.filter(pairs, lambda x: ~x["old_text"].eqNullSafe(x["new_text"]))


def catalog_score_changes(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Tracks whose top genre changed from one day's deliveries to the next, with
    the lines that changed in between.

    A track is scored once per day on which it got lines, from all lines delivered
    by the end of that day. Not being scorable counts as a genre of its own.
    """
    model = saved_model(spark, tables_dir, name)
    catalog = table(spark, tables_dir, "catalog_tracks").select("track_id")
    lines = table(spark, tables_dir, "lyric_lines").select("track_id", "line_no", "text", "delivered_at")
    history = line_history(lines.join(catalog, "track_id", "left_semi"))
    days = history.select("track_id", "deliveries", F.explode(F.array_distinct(F.transform("deliveries", lambda x: x["day"]))).alias("day"))
    known = F.transform(F.filter(lines_on(F.col("day")), lambda x: x["has_text"]), lambda x: x["text"])
    texts = days.select("track_id", "day", known.alias("known")).select(
        "track_id", "day", F.when(F.size("known") > 0, F.array_join("known", "\n")).alias("text")
    )
    scored = scoring.with_top_class(scoring.score_text(texts, "text", model), model)
    runs = Window.partitionBy("track_id").orderBy("day")
    changes = scored.select(
        "track_id", F.col("day").alias("run_date"), F.lag("day").over(runs).alias("previous"),
        F.lag("top_class").over(runs).alias("old_class"), F.col("top_class").alias("new_class"),
    ).where(F.col("previous").isNotNull() & ~F.col("old_class").eqNullSafe(F.col("new_class")))
    # Only the few tracks that changed need their lines again.
    return changes.join(history, "track_id").select(
        "track_id", "run_date", "old_class", "new_class",
        changed_lines(lines_on(F.col("previous")), lines_on(F.col("run_date"))).alias("changed_lines"),
    )
