"""Token tables, sentences and passages.

For one text per row, exploding tokens and grouping them back is the
identity, so the feature path keeps tokens in arrays. These operators are
for token tables and for multi-row documents (lyric lines), where rows are
grouped into passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens_col: str, keys: list[str], pos_col: str = "pos", token_col: str = "token") -> DataFrame:
    """One row per token occurrence with ``keys``, the 0-based position and
    the token. Null or empty lists give no row; the empty token gives one."""
    return df.select(*keys, F.posexplode(tokens_col).alias(pos_col, token_col)).withColumn(
        pos_col, F.col(pos_col).cast("int")
    )


def join_tokens(tokens: DataFrame, keys: list[str], token_col: str = "token", pos_col: str = "pos", out_col: str = "sentence") -> DataFrame:
    """Group a token table by ``keys`` and join each group's tokens, in
    position order, with single spaces."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("p"), F.col(token_col).alias("t"))))
    return tokens.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda x: x["t"]), " ").alias(out_col))


def sentence_of(stems_col: str) -> F.Column:
    """A row's stems joined by single spaces; null when there are none."""
    stems = F.col(stems_col)
    return F.when(F.size(stems) > 0, F.array_join(stems, " "))


def group_passages(
    sentences: DataFrame,
    id_col: str,
    row_col: str,
    sentence_col: str = "sentence",
    size: int = 1,
    label_col: str | None = None,
) -> DataFrame:
    """Group sentences into passages of ``size`` consecutive row numbers.

    ``block = floor((row - 1) / size) + 1`` follows the global numbering, so a
    block can cover two ids and then yields one passage for each. A passage's
    tokens are its sentences in row order joined by spaces and split again at
    every space (empty pieces kept). Its label is the label of its first row.
    Groups hold at most ``size`` rows.
    """
    if size < 1:
        raise ValueError("passage size must be at least 1")
    block = (F.floor((F.col(row_col) - 1) / F.lit(size)) + 1).cast("bigint")
    fields = [F.col(row_col).alias("r"), F.col(sentence_col).alias("s")]
    if label_col is not None:
        fields.append(F.col(label_col).alias("l"))
    rows = F.array_sort(F.collect_list(F.struct(*fields)))
    aggs = [F.split(F.array_join(F.transform(rows, lambda x: x["s"]), " "), " ", -1).alias("tokens")]
    if label_col is not None:
        aggs.append(rows.getItem(0)["l"].alias(label_col))
    return (
        sentences.where(F.col(sentence_col).isNotNull())
        .withColumn("block", block)
        .groupBy(id_col, "block")
        .agg(*aggs)
    )
