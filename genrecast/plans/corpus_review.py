"""Jobs that compare words and artists with the labelled corpus: what sets genres
apart, what a network has never read, and which tracks clash with their artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.operators import scoring
from genrecast.operators.features import DEFAULT_WIDTH, bucket_of
from genrecast.plans.catalog import catalog_scores
from genrecast.plans.common import SMALL_MODEL, table, usable_rows
from genrecast.plans.models import saved_model
from genrecast.session import checkpoint_root
from genrecast.sources.requests import first_deliveries, parse_requests
from genrecast.vocabulary import GENRES


def _written(df: DataFrame) -> DataFrame:
    """Write a table to the checkpoint folder. Spark splits the hot keys of a join
    with a stored table by itself, but not those of a join with an aggregate."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _usable_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_rows(table(spark, tables_dir, "songs", row_local=True).select("genre", "lyrics")).select("label", "stems")


def find_genre_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often a genre's songs have a stem than other songs do, with
    Pearson's chi-squared statistic of the difference.

    Songs are counted per stem and genre in one pass, with one more count per song
    for the totals.
    """
    stems = _usable_stems(spark, tables_dir)
    marks = stems.select("label", F.explode(F.concat(F.array_distinct("stems"), F.array(F.lit(None).cast("string")))).alias("stem"))
    per_label = [F.count_if(F.col("label") == label).alias(str(label)) for label in range(len(GENRES))]
    counts = _written(marks.groupBy("stem").agg(*per_label))
    totals = counts.where("stem IS NULL").drop("stem").first() or [0] * len(GENRES)
    rows = F.array(*[F.struct(F.lit(i).alias("label"), F.col(str(i)).alias("n"), F.lit(n).cast("long").alias("own")) for i, n in enumerate(totals)])
    everyone = sum(totals)
    found = counts.where("stem IS NOT NULL").select("stem", sum(F.col(str(i)) for i in range(len(GENRES))).alias("have"), F.inline(rows)).where("n > 0")
    have, n, own = (F.col(name).cast("double") for name in ("have", "n", "own"))
    others = everyone - own
    apart = n * (others - (have - n)) - (own - n) * (have - n)
    return found.select(
        "label", "stem", F.col("n").alias("n_songs"), (n / own).alias("share"), F.try_divide(have - n, others).alias("share_elsewhere"),
        F.try_divide(everyone * apart * apart, own * others * have * (everyone - have)).alias("chi_squared"),
    )


def find_unfamiliar_requests(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """How many stems of each request no usable song has, and how many of those a
    network mistakes for a known stem, as they share its bucket."""
    known = _written(_usable_stems(spark, tables_dir).select(F.explode("stems").alias("stem")).distinct().withColumn("known", F.lit(1)))
    # At most one row per bucket.
    buckets = bucket_of(known, "stem", width).select("bucket").distinct().withColumn("taken", F.lit(1))
    requests = first_deliveries(table(spark, tables_dir, "predict_requests").select("request_id", "received_at", "body"))
    texts = parse_requests(requests).select("request_id", "lyrics")
    words = scoring.with_status_and_stems(texts, "lyrics").select("request_id", "status", F.explode_outer("stems").alias("stem"))
    words = bucket_of(words.withColumn("word", F.coalesce("stem", F.lit(""))), "word", width).drop("word")
    words = words.join(known, "stem", "left").join(F.broadcast(buckets), "bucket", "left")
    unknown = F.col("known").isNull()

    def count(of: Column) -> Column:
        return F.when(F.col("status") == "ok", F.count_if(of))

    return words.groupBy("request_id", "status").agg(
        count(F.col("stem").isNotNull()).alias("n_stems"), count(unknown).alias("n_unknown"),
        count(unknown & F.col("taken").isNotNull()).alias("n_mistaken"),
    )


def artist_key(name: str) -> Column:
    """An artist's name without padding and case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")), F.lit(""))


def review_catalog_genres(spark: SparkSession, tables_dir: str, name: str = SMALL_MODEL) -> DataFrame:
    """Each track's predicted genre beside the most common genre of its artist's
    labelled songs, and whether the two clash."""
    model = saved_model(spark, tables_dir, name)
    songs = table(spark, tables_dir, "songs").select(artist_key("artist_name").alias("artist"), T.encode_labels("genre").alias("label"))
    counts = songs.where("artist IS NOT NULL AND label != -1").groupBy("artist", "label").agg(F.count(F.lit(1)).alias("n"))
    artists = _written(counts.groupBy("artist").agg(
        F.sum("n").alias("n_songs"), F.max(F.struct("n", (-F.col("label")).alias("below"))).alias("most")
    ))
    tracks = table(spark, tables_dir, "catalog_tracks").select("track_id", artist_key("artist_name").alias("artist"))
    tracks = tracks.join(artists, "artist", "left")
    artist_class = T.label_name(-F.col("most.below"))
    return catalog_scores(spark, tables_dir, model).join(tracks, "track_id").select(
        "track_id", "status", "top_class", "top_probability", F.coalesce("n_songs", F.lit(0)).cast("long").alias("n_songs"),
        artist_class.alias("artist_class"), (F.col("most.n") / F.col("n_songs")).alias("artist_share"),
        (F.col("top_class") != artist_class).alias("clash"),
    )
