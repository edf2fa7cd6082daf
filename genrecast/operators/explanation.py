"""Which words speak for a text's predicted class.

A text is scored once more for each of its distinct stems, without that stem. The
network's first layer is a sum over the text's stems, so leaving one out takes one
subtraction there instead of another pass over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from genrecast.operators.features import bucket_of
from genrecast.operators.network import GenreModel, first_layer_sums, probabilities_from_sums

#: Stems left out at a time, which bounds the memory that their scores take.
_AT_ONCE = 20_000


def _explain(tokens: pa.Table, keys: list[str], layers, weights) -> Iterator[pa.RecordBatch]:
    """The effect of each distinct stem of whole texts. A text's tokens lie
    together, its first one at position 0."""
    text = np.cumsum(tokens["pos"].to_numpy() == 0) - 1
    bucket = tokens["bucket"].to_numpy().astype(np.int64)
    stem = tokens["stem"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    _, first, n = np.unique(text * (stem.max() + 1) + stem, return_index=True, return_counts=True)
    cells, n_cell = np.unique(text * layers[0] + bucket, return_counts=True)
    offsets = np.searchsorted(cells // layers[0], np.arange(text[-1] + 2))
    sums = first_layer_sums(offsets, cells % layers[0], n_cell.astype(float), layers, weights)
    whole = probabilities_from_sums(sums, layers, weights)
    top = whole.argmax(axis=1)
    per_bucket = weights[:layers[0] * layers[1]].reshape(layers[0], layers[1])
    for start in range(0, len(first), _AT_ONCE):
        at, count = first[start:start + _AT_ONCE], n[start:start + _AT_ONCE]
        own = text[at]
        without = probabilities_from_sums(sums[own] - count[:, None] * per_bucket[bucket[at]], layers, weights)
        found = tokens.select([*keys, "stem"]).take(at).combine_chunks()
        columns = [
            pa.array(count.astype(np.int64)), pa.array(top[own].astype(np.int32)),
            pa.array(whole[own, top[own]]), pa.array(without[np.arange(len(own)), top[own]]),
        ]
        for name, column in zip(("n", "top_index", "top_probability", "probability_without"), columns):
            found = found.append_column(name, column)
        yield from found.to_batches()


def stem_effects(df: DataFrame, stems_col: str, model: GenreModel, keys: list[str]) -> DataFrame:
    """One row per distinct stem of each row's list: ``keys``, ``stem``, ``n`` (how
    often it occurs), ``top_index`` and ``top_probability`` of the whole list, and
    ``probability_without``, that class's probability when the stem is taken out.

    Null and empty lists give no rows. Row-local: tokens of a text are exploded and
    put together again in the same task.
    """
    tokens = df.select(*keys, F.posexplode(stems_col).alias("pos", "stem"))
    tokens = bucket_of(tokens, "stem", model.num_features)
    weights = model.broadcast(df.sparkSession)

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(batch.column("pos").to_numpy() == 0)
            if len(starts):
                # What came before the last start belongs to complete texts.
                whole = pa.Table.from_batches([*waiting, batch.slice(0, starts[-1])])
                if len(whole):
                    yield from _explain(whole, keys, *weights.value)
                waiting = []
                batch = batch.slice(starts[-1])
            waiting.append(batch)
        if waiting:
            yield from _explain(pa.Table.from_batches(waiting), keys, *weights.value)

    fields = [tokens.schema[name] for name in (*keys, "stem")]
    fields += [StructField("n", LongType()), StructField("top_index", IntegerType())]
    fields += [StructField(name, DoubleType()) for name in ("top_probability", "probability_without")]
    return tokens.mapInArrow(effects, StructType(fields))
