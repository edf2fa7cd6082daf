"""JSON-lines responses: one object per scored text, ``id`` first and then
one key per class name, in vocabulary order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.session import newest_version, replace_output


def response_json(id_col: str, labels, probability_col: str = "probability") -> F.Column:
    """The response object of a row as JSON text."""
    p = F.col(probability_col)
    fields = [F.col(id_col).alias("id")] + [p.getItem(i).alias(name) for i, name in enumerate(labels)]
    return F.to_json(F.struct(*fields))


def write_responses_json(df: DataFrame, id_col: str, labels, path: str, probability_col: str = "probability") -> str:
    """Write JSON lines under ``path`` in place of the last ones; return their folder."""
    lines = df.select(response_json(id_col, labels, probability_col).alias("value"))
    return replace_output(df.sparkSession, path, lines.write.text)


def read_responses_json(spark: SparkSession, path: str, labels) -> DataFrame:
    """The responses last written under ``path``: id, keys in written order,
    probabilities in that order."""
    schema = "id bigint, " + ", ".join(f"`{name}` double" for name in labels)
    raw = spark.read.text(newest_version(spark, path))
    parsed = raw.select(F.json_object_keys("value").alias("keys"), F.from_json("value", schema).alias("o"))
    return parsed.select(
        F.col("o.id").alias("id"),
        "keys",
        F.array(*[F.col("o").getField(name) for name in labels]).alias("probability"),
    )
