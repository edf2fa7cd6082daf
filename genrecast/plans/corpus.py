"""Jobs over the labelled corpus (``songs``): preparation, text steps,
vocabulary, features and splits.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; all are
row-local except where a grouping is the point (label counts, vocabulary,
bucket load) and there Spark aggregates partially on the map side first, so
a hot genre or word never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.stemming import stem_word, with_stems
from genrecast.operators import features as FE
from genrecast.operators import ids, split, tokens
from genrecast.plans.common import (
    labelled_tokens,
    sql_clean,
    sql_filtered,
    sql_genre_name,
    sql_label,
    sql_tokens,
    sql_visible,
    table,
    usable_rows,
)
from genrecast.vocabulary import ENGLISH_STOP_WORDS


def _songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "songs", row_local=True)


def project_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus columns training uses, with lyrics renamed to value."""
    return _songs(spark, tables_dir).select(
        "song_id", "artist_name", "track_name", "release_date", "genre", F.col("lyrics").alias("value")
    )


PROJECT_CORPUS_SQL = "SELECT song_id, artist_name, track_name, release_date, genre, lyrics AS value FROM songs"


def cast_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year text as an integer, malformed values null."""
    return _songs(spark, tables_dir).select("song_id", "release_date", T.cast_year("release_date").alias("year"))


CAST_YEAR_SQL = (
    "SELECT song_id, release_date, TRY_CAST(NULLIF(regexp_extract(release_date, "
    r"'^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER) AS year FROM songs"
)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed class index of each raw genre, -1 for unknown or missing."""
    return _songs(spark, tables_dir).select("song_id", "genre", T.encode_labels("genre").alias("label"))


ENCODE_LABELS_SQL = f"SELECT song_id, genre, {sql_label('genre')} AS label FROM songs"


def genre_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct raw spellings per encoded class, -1 included."""
    labelled = _songs(spark, tables_dir).select("genre", T.encode_labels("genre").alias("label"))
    return labelled.groupBy("label").agg(
        T.label_name(F.first("label")).alias("genre"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("genre") + F.max(F.col("genre").isNull().cast("int"))).cast("bigint").alias("n_spellings"),
    )


GENRE_LABEL_COUNTS_SQL = f"""
SELECT label, {sql_genre_name('label')} AS genre, count(*) AS n_rows,
       CAST(count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_spellings
FROM (SELECT genre, {sql_label('genre')} AS label FROM songs) GROUP BY label
"""


def artist_key(c: str) -> F.Column:
    """Artist name folded for grouping: surrounding whitespace trimmed,
    lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.col(c), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""))


def artist_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs per (artist, encoded genre), artist names folded for case and
    padding, to see which artists the corpus labels with which genres.

    A prolific artist is folded map-side by the partial count before the
    shuffle, so it never gathers its raw rows in one task.
    """
    songs = _songs(spark, tables_dir).select("artist_name", "genre")
    keyed = songs.select(artist_key("artist_name").alias("artist"), T.encode_labels("genre").alias("label"))
    counts = keyed.groupBy("artist", "label").agg(F.count(F.lit(1)).alias("n_songs"))
    return counts.select("artist", "label", T.label_name("label").alias("genre"), "n_songs")


ARTIST_GENRE_COUNTS_SQL = f"""
SELECT artist, label, {sql_genre_name('label')} AS genre, count(*) AS n_songs
FROM (SELECT lower(regexp_replace(artist_name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS artist,
             {sql_label('genre')} AS label FROM songs)
GROUP BY artist, label
"""


def corpus_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows training cannot use, with the reason: unlabelled, no_text or
    no_tokens (no kept token, hence no stem)."""
    df = labelled_tokens(_songs(spark, tables_dir).select("song_id", "genre", "lyrics"))
    reason = (
        F.when(F.col("label") == -1, "unlabelled")
        .when(F.col("lyrics").isNull(), "no_text")
        .when(F.size("filtered") == 0, "no_tokens")
    )
    return df.select("song_id", reason.alias("reason")).where(F.col("reason").isNotNull())


CORPUS_QUARANTINE_SQL = f"""
SELECT song_id, reason FROM (
  SELECT song_id, CASE WHEN {sql_label('genre')} = -1 THEN 'unlabelled'
                       WHEN lyrics IS NULL THEN 'no_text'
                       WHEN len({sql_filtered('lyrics')}) = 0 THEN 'no_tokens' END AS reason
  FROM songs) WHERE reason IS NOT NULL
"""


def drop_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose lyrics hold at least one visible character."""
    return _songs(spark, tables_dir).select("song_id", "lyrics").where(T.has_visible_text("lyrics"))


DROP_BLANK_TEXT_SQL = f"SELECT song_id, lyrics FROM songs WHERE {sql_visible('lyrics')}"


def scoring_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled scoring shape: string id, text, label -1.0."""
    return _songs(spark, tables_dir).select(
        F.col("song_id").cast("string").alias("id"), F.col("lyrics").alias("value"), F.lit(-1.0).alias("label")
    )


SCORING_FRAME_SQL = "SELECT CAST(song_id AS VARCHAR) AS id, lyrics AS value, CAST(-1.0 AS DOUBLE) AS label FROM songs"


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lyrics without punctuation or non-ASCII, whitespace runs squeezed."""
    return _songs(spark, tables_dir).select("song_id", T.clean_text("lyrics").alias("clean"))


CLEAN_TEXT_SQL = f"SELECT song_id, {sql_clean('lyrics')} AS clean FROM songs"


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of the cleaned lyrics."""
    return _songs(spark, tables_dir).select("song_id", T.tokenize(T.clean_text("lyrics")).alias("words"))


TOKENIZE_SQL = f"SELECT song_id, {sql_tokens(sql_clean('lyrics'))} AS words FROM songs"


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    return _songs(spark, tables_dir).select("song_id", T.filtered_tokens("lyrics").alias("filtered"))


REMOVE_STOP_WORDS_SQL = f"SELECT song_id, {sql_filtered('lyrics')} AS filtered FROM songs"


def stem_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter2 stems of every kept token, per corpus row."""
    return FE.with_stems(_songs(spark, tables_dir).select("song_id", "lyrics"), "lyrics")


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct kept token with its stem and total occurrences.

    Tokens are counted first (partial aggregation on the map side), so the
    stemmer sees each distinct token once.
    """
    toks = _songs(spark, tables_dir).select(F.explode(T.filtered_tokens("lyrics")).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences"))
    return counts.select("token", stem_word("token").alias("stem"), "n_occurrences")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: words after tokenizing, kept tokens, and distinct stems."""
    df = _songs(spark, tables_dir).select("song_id", "lyrics")
    df = df.select("song_id", T.tokenize(T.clean_text("lyrics")).alias("words"))
    df = df.select("song_id", F.size("words").alias("n_words"), T.remove_stop_words("words").alias("filtered"))
    df = with_stems(df, "filtered", "stems")
    return df.select(
        "song_id",
        "n_words",
        F.size("filtered").alias("n_kept"),
        F.size(F.array_distinct("stems")).alias("n_distinct_stems"),
    ).select(
        "song_id",
        *[F.when(F.col(c) >= 0, F.col(c)).cast("int").alias(c) for c in ("n_words", "n_kept", "n_distinct_stems")],
    )


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept token occurrence with song id, label and position."""
    df = labelled_tokens(_songs(spark, tables_dir).select("song_id", "genre", "lyrics"))
    df = df.withColumn("label", F.col("label").cast("double"))
    return tokens.explode_tokens(df, "filtered", ["song_id", "label"])


EXPLODE_TOKENS_SQL = f"""
SELECT song_id, label, CAST(pos - 1 AS INTEGER) AS pos, filtered[pos] AS token
FROM (SELECT song_id, CAST({sql_label('genre')} AS DOUBLE) AS label, {sql_filtered('lyrics')} AS filtered FROM songs) t,
     LATERAL (SELECT unnest(range(1, len(t.filtered) + 1)) AS pos)
"""


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 1-based row number over the whole corpus in song_id order."""
    return ids.number_rows(_songs(spark, tables_dir).select("song_id"), ["song_id"])


NUMBER_ROWS_SQL = "SELECT song_id, row_number() OVER (ORDER BY song_id) AS row_number FROM songs"


def _featurized(spark: SparkSession, tables_dir: str, width: int) -> DataFrame:
    df = _songs(spark, tables_dir).select("song_id", "genre", "lyrics").where(F.col("lyrics").isNotNull())
    df = FE.with_stems(df.withColumn("label", T.encode_labels("genre")).drop("genre"), "lyrics")
    return FE.hash_term_counts(df.where(F.size("stems") > 0), "stems", width)


def featurize(spark: SparkSession, tables_dir: str, width: int = FE.DEFAULT_WIDTH) -> DataFrame:
    """Labelled sparse term-count vectors of every row with a stem."""
    return _featurized(spark, tables_dir, width).select(
        "song_id", F.col("label").cast("double").alias("label"), "indices", "values"
    )


def hash_term_counts(spark: SparkSession, tables_dir: str, width: int = FE.DEFAULT_WIDTH) -> DataFrame:
    """One row per (corpus row, bucket) with the count of its stems there."""
    df = _featurized(spark, tables_dir, width)
    return df.select("song_id", F.inline(FE.sparse_entries("indices", "values"))).select(
        "song_id", F.col("bucket").cast("int"), F.col("count").cast("bigint")
    )


def hash_bucket_load(spark: SparkSession, tables_dir: str, width: int = FE.DEFAULT_WIDTH) -> DataFrame:
    """Distinct stems and occurrences per hash bucket of the vocabulary."""
    per_stem = stem_vocabulary(spark, tables_dir).groupBy("stem").agg(F.sum("n_occurrences").alias("n"))
    bucketed = FE.bucket_of(per_stem, "stem", width)
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_stems"), F.sum("n").cast("bigint").alias("n_occurrences")
    )


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 1234) -> DataFrame:
    """Keyed side of each usable row: copies of a text share a side."""
    usable = _usable_keys(spark, tables_dir)
    return split.keyed_split(usable, "lyrics", 0.8, seed).select("song_id", "side")


def usable_songs(songs: DataFrame) -> DataFrame:
    """Rows training can use, with ``label``, ``filtered`` and their lyrics."""
    return labelled_tokens(songs).where((F.col("label") != -1) & F.col("lyrics").isNotNull() & (F.size("filtered") > 0))


def _usable_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_songs(_songs(spark, tables_dir).select("song_id", "genre", "lyrics"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT song_id, CASE WHEN CAST(('0x' || substr(md5('1234:' || lyrics), 1, 8)) AS UBIGINT) % 100 < 80
                     THEN 'train' ELSE 'test' END AS side
FROM songs
WHERE {sql_label('genre')} <> -1 AND lyrics IS NOT NULL AND len({sql_filtered('lyrics')}) > 0
"""


def random_split(spark: SparkSession, tables_dir: str, seed: int = 1234) -> DataFrame:
    """Random side of each usable row, about 80% train, seeded."""
    usable = _usable_keys(spark, tables_dir).select("song_id")
    return split.random_split(usable, (0.8, 0.2), seed).select("song_id", "side")


def usable_features(
    spark: SparkSession, tables_dir: str, width: int = FE.DEFAULT_WIDTH, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Usable rows with stems, term counts, the ML vector, the keyed side and
    the key's bucket, from 0 to 99."""
    songs = table(spark, tables_dir, "songs", costly=True)
    songs = songs.select("song_id", "genre", "lyrics", split.keyed_bucket("lyrics").alias("key_bucket"))
    df = usable_rows(split.keyed_split(songs, "lyrics", 0.8, 1234), stop_words)
    return FE.hash_term_counts(df, "stems", width, vector_col="features")
