"""Row ids and gap-free global row numbers.

``number_rows`` avoids the single-partition window a global ``row_number``
would plan. The rows are range-partitioned and sorted once (a unique
tie-breaker keeps one hot key from landing in a single task), the sorted
table is checkpointed to the shared checkpoint folder so that every later
read sees the same partitions, and each row's number is its position inside
its partition plus the row count of all earlier partitions. The offsets
table has one row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrecast.session import checkpoint_root


def ensure_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add a unique ``bigint`` id when ``id_col`` is missing; otherwise
    return the input unchanged (existing ids, duplicates included, stay).

    Generated ids depend on the input partitioning: materialise the result
    before using the ids in more than one place.
    """
    if id_col in df.columns:
        return df
    return df.withColumn(id_col, F.monotonically_increasing_id())


def number_rows(
    df: DataFrame,
    order_by: list[Column | str],
    out_col: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free 1-based ``bigint`` position over the whole table.

    Rows equal in every ``order_by`` key take consecutive numbers in an
    unspecified order among themselves. The result does not depend on how
    the input is partitioned.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tie = "__rn_tie"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    if num_partitions:
        keyed = keyed.repartitionByRange(num_partitions, *keys, F.col(tie))
        ordered = keyed.sortWithinPartitions(*keys, F.col(tie))
    else:
        ordered = keyed.orderBy(*keys, F.col(tie))
    ordered = ordered.checkpoint(eager=True)

    placed = ordered.withColumn("__rn_pid", F.spark_partition_id()).withColumn(
        "__rn_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = placed.groupBy("__rn_pid").agg(F.count(F.lit(1)).alias("__rn_n"))
    offsets = counts.withColumn(
        "__rn_offset",
        F.coalesce(
            F.sum("__rn_n").over(Window.orderBy("__rn_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__rn_pid", "__rn_offset")
    numbered = placed.join(F.broadcast(offsets), "__rn_pid").withColumn(
        out_col, (F.col("__rn_offset") + F.col("__rn_pos") + 1).cast("bigint")
    )
    return numbered.drop("__rn_pid", "__rn_pos", "__rn_offset", tie)
