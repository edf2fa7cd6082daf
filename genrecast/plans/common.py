"""Shared pieces of the jobs: table access and the corpus preparation chain.

Every job takes the folder holding the Parquet tables; it names no folder
of its own. The SQL fragments restate the column functions in DuckDB's
dialect; the jobs' SQL statements are built from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions import text as T
from genrecast.functions.stemming import with_stems as stem_frame
from genrecast.vocabulary import ENGLISH_STOP_WORDS, GENRES

SMALL_MODEL = "genre_mlp_small"


#: Session setting: partitions that inputs of row-local jobs are dealt over.
INPUT_PARTITIONS = "spark.genrecast.input.partitions"


def spread(df: DataFrame, costly: bool = False) -> DataFrame:
    """Deal an input over as many partitions as the session setting says.

    Without the setting the input stays as it is, unless the work on its rows is
    ``costly``: then it is dealt over all cores. Set it where tables are a
    few small files, each of which would otherwise be a single task for the
    text chain and stemming.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = df.sparkSession.conf.get(INPUT_PARTITIONS, None) or (3 * cores if costly else None)
    return df.repartition(int(target)) if target else df


def table(spark: SparkSession, tables_dir: str, name: str, row_local: bool = False, costly: bool = False) -> DataFrame:
    """A Parquet table of the folder. With ``row_local`` or ``costly`` (the job's next
    steps are row-local work such as text processing or scoring) the session
    may spread it, see :func:`spread`; jobs that group or sort first get their
    parallelism from that shuffle instead."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df, costly) if row_local or costly else df


def labelled_tokens(songs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """songs with ``label`` (int) and ``filtered`` (kept tokens of lyrics)."""
    return songs.withColumn("label", T.encode_labels("genre")).withColumn(
        "filtered", T.filtered_tokens("lyrics", stop_words)
    )


def usable_rows(songs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Rows training can use: labelled, with text and at least one token
    (stems are empty exactly when the kept token list is).

    The token-count condition is applied after the stemming step, so the
    text chain is not evaluated a second time inside the filter.
    """
    labelled = labelled_tokens(songs, stop_words).where((F.col("label") != -1) & F.col("lyrics").isNotNull())
    return stem_frame(labelled.drop("genre", "lyrics"), "filtered", "stems").where(F.size("filtered") > 0)


# ---- DuckDB fragments -------------------------------------------------------

WS = r"[ \t\n\x0B\f\r]"


def sql_label(col: str) -> str:
    cases = " ".join(f"WHEN '{g}' THEN {i}" for i, g in enumerate(GENRES))
    key = rf"lower(regexp_replace({col}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"
    return f"CAST(CASE {key} {cases} ELSE -1 END AS INTEGER)"


def sql_clean(col: str) -> str:
    inner = rf"regexp_replace(trim({col}, ' '), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')"
    return f"regexp_replace({inner}, '{WS}{{2,}}', ' ', 'g')"


def sql_tokens(clean_sql: str) -> str:
    low = f"lower({clean_sql})"
    stripped = f"regexp_replace({low}, '{WS}+$', '')"
    return (
        f"CASE WHEN {low} IS NULL THEN NULL "
        f"WHEN {stripped} = '' AND {low} <> '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE regexp_split_to_array({stripped}, '{WS}') END"
    )


def sql_stop_words() -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def sql_filtered(col: str) -> str:
    return f"list_filter({sql_tokens(sql_clean(col))}, lambda w: NOT list_contains({sql_stop_words()}, lower(w)))"


def sql_visible(col: str) -> str:
    return rf"coalesce(regexp_matches({col}, '[^ \t\n\x0B\f\r\p{{Z}}\x{{FEFF}}]'), false)"


def sql_status(text_col: str, filtered_sql: str) -> str:
    return (
        f"CASE WHEN {text_col} IS NULL THEN 'invalid' WHEN NOT {sql_visible(text_col)} THEN 'blank' "
        f"WHEN len({filtered_sql}) = 0 THEN 'no_tokens' ELSE 'ok' END"
    )


def sql_genre_name(label_sql: str) -> str:
    cases = " ".join(f"WHEN {i} THEN '{g}'" for i, g in enumerate(GENRES))
    return f"CASE {label_sql} {cases} END"
