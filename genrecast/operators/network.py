"""Multilayer-perceptron genre model: weights, forward pass and predictions.

A model is its layer sizes, class names, feature width and one flat weight
vector. Per layer from ``n_in`` to ``n_out`` units at running offset ``o``,
the weight from input ``i`` to output ``j`` sits at ``o + i * n_out + j``,
followed by the ``n_out`` biases. Hidden layers apply the logistic sigmoid,
the last layer softmax. This is the layout Spark ML's MLP uses, so trained
Spark models convert without reordering.

Scoring is map-only: the weights (bounded by the layer sizes, checked on
load) are broadcast once and each Arrow batch runs a sparse first layer and
dense later layers in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from genrecast.vocabulary import ENGLISH_STOP_WORDS, GENRES

# Refuse to broadcast a model larger than this many weights (about 2 GiB).
MAX_BROADCAST_WEIGHTS = 256_000_000

# Bytes of scratch memory one chunk of the sparse first layer may use.
_CHUNK_BYTES = 32 * 1024 * 1024


def weight_count(layers) -> int:
    """Number of weights and biases of a fully connected network."""
    return int(sum(a * b + b for a, b in zip(layers[:-1], layers[1:])))


@dataclass
class GenreModel:
    """A genre classifier network with its text and feature settings."""

    layers: tuple[int, ...]
    weights: np.ndarray
    labels: tuple[str, ...] = GENRES
    name: str = "genre_mlp"
    model_id: int | None = None
    block_size: int = 128
    max_iter: int = 100
    seed: int = 1234
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    _broadcast: object = field(default=None, repr=False, compare=False)

    def __post_init__(self):
        self.layers = tuple(int(x) for x in self.layers)
        self.labels = tuple(self.labels)
        self.stop_words = tuple(self.stop_words)
        self.weights = np.asarray(self.weights, dtype=np.float64)
        expected = weight_count(self.layers)
        if self.weights.shape != (expected,):
            raise ValueError(f"model {self.name}: {self.weights.size} weights, layers need {expected}")
        if self.layers[-1] != len(self.labels):
            raise ValueError(f"model {self.name}: {self.layers[-1]} outputs but {len(self.labels)} labels")
        if not np.all(np.isfinite(self.weights)):
            raise ValueError(f"model {self.name}: weights must be finite")

    @property
    def num_features(self) -> int:
        return self.layers[0]

    def broadcast(self, spark: SparkSession):
        """Broadcast the weights once per model object; later calls reuse it."""
        if self.weights.size > MAX_BROADCAST_WEIGHTS:
            raise ValueError(f"model {self.name} too large to broadcast: {self.weights.size} weights")
        if self._broadcast is None:
            self._broadcast = spark.sparkContext.broadcast((self.layers, self.weights))
        return self._broadcast


def layer_views(layers, weights):
    out, offset = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        w = weights[offset : offset + n_in * n_out].reshape(n_in, n_out)
        b = weights[offset + n_in * n_out : offset + n_in * n_out + n_out]
        out.append((w, b))
        offset += n_in * n_out + n_out
    return out


def sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _dense(a: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ w + b`` summed input by input in a fixed order, so a row's
    result never depends on which other rows share its batch."""
    out = np.empty((a.shape[0], w.shape[1]), dtype=np.float64)
    step = max(1, (_CHUNK_BYTES // 8) // max(1, w.size))
    for lo in range(0, a.shape[0], step):
        part = a[lo : lo + step]
        out[lo : lo + step] = np.add.reduce(part[:, :, None] * w[None, :, :], axis=1) + b
    return out


def first_layer_sums(offsets: np.ndarray, idx: np.ndarray, val: np.ndarray, layers, weights) -> np.ndarray:
    """What reaches the first hidden layer, without its biases, from sparse rows
    given as CSR ``offsets``/``idx``/``val``. Only the weight rows of present
    buckets are gathered and summed."""
    w0, _ = layer_views(layers, weights)[0]
    n_rows = len(offsets) - 1
    n_hidden = w0.shape[1]
    z = np.zeros((n_rows, n_hidden), dtype=np.float64)
    max_nnz = max(1, _CHUNK_BYTES // (8 * n_hidden))
    start = 0
    while start < n_rows:
        stop = start + 1
        while stop < n_rows and offsets[stop + 1] - offsets[start] <= max_nnz:
            stop += 1
        lo, hi = offsets[start], offsets[stop]
        gathered = w0[idx[lo:hi]] * val[lo:hi, None]
        seg = offsets[start:stop] - lo
        nonempty = offsets[start + 1 : stop + 1] > offsets[start:stop]
        if nonempty.any():
            z[start:stop][nonempty] = np.add.reduceat(gathered, seg[nonempty], axis=0)
        start = stop
    return z


def probabilities_from_sums(sums: np.ndarray, layers, weights) -> np.ndarray:
    """Class probabilities from :func:`first_layer_sums`; later layers are small
    and dense."""
    views = layer_views(layers, weights)
    a = sums + views[0][1]
    for w, b in views[1:]:
        a = _dense(sigmoid(a), w, b)
    return _softmax(a)


def forward_sparse(offsets: np.ndarray, idx: np.ndarray, val: np.ndarray, layers, weights) -> np.ndarray:
    """Class probabilities of sparse rows given as CSR ``offsets``/``idx``/``val``."""
    return probabilities_from_sums(first_layer_sums(offsets, idx, val, layers, weights), layers, weights)


def _probability_udf(bc):
    @F.arrow_udf(ArrayType(DoubleType()))
    def probability(indices: pa.Array, values: pa.Array) -> pa.Array:
        layers, weights = bc.value
        n_out = layers[-1]
        valid = pa.compute.is_valid(indices).to_numpy(zero_copy_only=False)
        offsets = np.asarray(indices.offsets.to_numpy(), dtype=np.int64)
        offsets = offsets - offsets[0]
        idx = np.asarray(indices.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
        val = np.asarray(values.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
        probs = forward_sparse(offsets, idx, val, layers, weights)
        out_offsets = pa.array(np.arange(0, (len(offsets) - 1) * n_out + 1, n_out, dtype=np.int32))
        return pa.ListArray.from_arrays(out_offsets, pa.array(probs.ravel()), mask=pa.array(~valid))

    return probability


def class_probability(model: GenreModel, spark: SparkSession, indices: Column | str, values: Column | str) -> Column:
    """``array<double>`` of class probabilities of a sparse term-count row."""
    idx = F.col(indices) if isinstance(indices, str) else indices
    val = F.col(values) if isinstance(values, str) else values
    return _probability_udf(model.broadcast(spark))(idx, val)


def argmax_index(probability: Column | str) -> Column:
    """0-based index of the largest entry; ties go to the lowest index."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def score_features(
    df: DataFrame,
    model: GenreModel,
    indices_col: str = "indices",
    values_col: str = "values",
    probability_col: str = "probability",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Add ``probability`` and ``prediction`` (class index as double).

    Rows with null features get null in both.
    """
    prob = class_probability(model, df.sparkSession, indices_col, values_col)
    return df.withColumn(probability_col, prob).withColumn(
        prediction_col, argmax_index(probability_col).cast("double")
    )


def percent_text(p: Column, decimals: int) -> Column:
    """``100 * p`` with fixed decimals rounded half up, then ``%``."""
    return F.format_string(f"%.{decimals}f%%", F.round(p * 100, decimals))


def model_from_spark_mlp(mlp_model, labels=GENRES, name: str = "genre_mlp", **settings) -> GenreModel:
    """Wrap a fitted Spark ML ``MultilayerPerceptronClassificationModel``."""
    layers = tuple(int(x) for x in mlp_model.getLayers())
    weights = mlp_model.weights.toArray()
    return GenreModel(layers=layers, weights=weights, labels=tuple(labels), name=name, **settings)
