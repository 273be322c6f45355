"""A small ReLU network with one independent sigmoid output per class.

Each epoch is one Spark job. Rows are hash-partitioned by key into *blocks* of ``steps_per_average``
mini-batches. One model replica per block is trained with Adam, all from the same weights, and the
replicas are averaged, weighted by row count (McMahan et al. 2017). More rows add replicas without
changing the steps per replica, so training behaves consistently for any data size or task count.
Only weights are sent over the network, and if a task fails, only that task is retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod

from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.models.shards import (
    count_shards,
    pack_arrays,
    sum_over_shards,
    to_dense,
    to_lists,
    to_matrix,
    unpack,
)
from wellcast.session import cached, create_small_dataframe
from wellcast.sources import files

_WORTHWHILE_SHARD_ROWS = 10_000

# Standard Adam decay rates for the first and second moments, and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# Keeps the moments of unused weights from decaying to subnormal numbers, which are very slow.
_FLOOR = 1e-100

# Number of rows converted to dense vectors at a time.
_CHUNK_ROWS = 512

# Approximate total number of weights across the replicas that a task trains at once.
_WEIGHTS_AT_ONCE = 2**16


class EpochMetrics(NamedTuple):
    """Training loss and accuracy at the end of an epoch."""

    epoch: int
    n_train: int
    loss: float
    accuracy: float


@dataclass(frozen=True)
class Layers:
    """Network weights as a flat vector, with a matrix view per layer whose last row is the bias.

    A 2-D ``weights`` array represents several replicas, each with its own batch.
    """

    sizes: Sequence[int]
    weights: np.ndarray

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> Layers:
        """Initialize with He uniform weights for ReLU units (He et al. 2015) and zero biases."""
        rng = np.random.default_rng(seed)
        layers = cls(
            sizes, np.zeros(sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes)))
        )
        for matrix, n_in in zip(layers.matrices, sizes):
            matrix[:-1] = rng.uniform(-1, 1, matrix[:-1].shape) * np.sqrt(6 / n_in)
        return layers

    @cached_property
    def matrices(self) -> list[np.ndarray]:
        views, start = [], 0
        for n_in, n_out in pairwise(self.sizes):
            layer = self.weights[..., start : start + (n_in + 1) * n_out]
            views.append(layer.reshape(*layer.shape[:-1], -1, n_out))
            start += layer.shape[-1]
        return views

    def forward(
        self, features: np.ndarray, matmul: Callable = np.matmul
    ) -> list[np.ndarray]:
        """Run a forward pass and return each layer's input, followed by the output logits."""
        activations = [features]
        for matrix in self.matrices:
            pre_activation = (
                matmul(activations[-1], matrix[..., :-1, :]) + matrix[..., -1:, :]
            )
            activations.append(
                pre_activation
                if matrix is self.matrices[-1]
                else np.maximum(pre_activation, 0)
            )
        return activations

    def gradient(self, features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the mean binary cross-entropy gradient, ignoring unlabelled (padding) rows."""
        *activations, logits = self.forward(features)
        is_labelled = targets.any(axis=-1, keepdims=True)
        n_terms = (
            np.maximum(is_labelled.sum(axis=-2, keepdims=True), 1) * targets.shape[-1]
        )
        error = (sigmoid(logits) - targets) * (is_labelled / n_terms)
        grads = []
        for matrix, activation in zip(reversed(self.matrices), reversed(activations)):
            grads += [
                error.sum(axis=-2),
                (activation.mT @ error).reshape(*error.shape[:-2], -1),
            ]
            if activation is not features:
                error = error @ matrix[..., :-1, :].mT * (activation > 0)
        return np.concatenate(grads[::-1], axis=-1)


class _Block(NamedTuple):
    keys: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray
    labels: np.ndarray


class _TrainingPass(NamedTuple):
    """One pass over a shard: evaluate the current network and train a replica on each block."""

    start: Layers
    moments: np.ndarray
    epochs_done: int
    n_steps: int
    learning_rate: float
    seed: int

    def __call__(self, shard_id: int, shard: pa.Table) -> list[np.ndarray]:
        """Return row-weighted sums of the loss and accuracy, updated weights and updated moments."""
        blocks = [_Block(*unpack(packed)) for packed in shard["block"].to_pylist()]
        groups = batched(blocks, _WEIGHTS_AT_ONCE // len(self.start.weights) + 1)
        state = sum(map(self._train, groups))
        return [sum(map(self._measure, blocks)), state[0], state[1:]]

    def _measure(self, block: _Block) -> np.ndarray:
        totals = np.zeros(2)
        for numbers, codes, labels in zip(
            *[_iter_batches(array, _CHUNK_ROWS) for array in block[1:]]
        ):
            logits = self.start.forward(to_dense(numbers, codes, self.start.sizes[0]))[
                -1
            ]
            targets = labels[:, None] == np.arange(logits.shape[1])
            loss = np.logaddexp(0, logits) - targets * logits
            totals += (
                loss.mean(axis=1).sum(),
                ((logits > 0) == targets).all(axis=1).sum(),
            )
        return totals

    def _train(self, blocks: Sequence[_Block]) -> np.ndarray:
        state = np.repeat(
            np.vstack([self.start.weights, self.moments])[:, None], len(blocks), 1
        )
        weights, first_moment, second_moment = state
        replicas = Layers(self.start.sizes, weights)
        for step, batch in enumerate(
            self._batches(blocks), self.epochs_done * self.n_steps + 1
        ):
            gradient = replicas.gradient(*batch) + _FLOOR
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            step_size = (
                self.learning_rate
                * (1 - _SQUARE_DECAY**step) ** 0.5
                / (1 - _MEAN_DECAY**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        return np.array([len(block.keys) for block in blocks]) @ state

    def _batches(
        self, blocks: Sequence[_Block]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield dense features and one-hot targets for each block's next shuffled mini-batch."""
        if not self.n_steps:
            return
        _, numbers, codes, labels = map(np.concatenate, zip(*blocks))
        batch_size = math.ceil(max(len(block.keys) for block in blocks) / self.n_steps)
        order = np.full((len(blocks), batch_size * self.n_steps), -1)
        offset = 0
        for block_order, (keys, *_) in zip(order, blocks):
            rng = np.random.default_rng(
                [self.seed, self.epochs_done, int(keys[0]) % 2**64]
            )
            block_order[: len(keys)] = offset + rng.permutation(len(keys))
            offset += len(keys)
        for step in range(self.n_steps):
            row_idx = order[:, step :: self.n_steps]
            features = to_dense(
                numbers[row_idx.ravel()], codes[row_idx.ravel()], self.start.sizes[0]
            )
            batch_labels = np.where(row_idx < 0, -1, labels[row_idx])[..., None]
            yield features.reshape(*row_idx.shape, -1), batch_labels == np.arange(
                self.start.sizes[-1]
            )


@dataclass(frozen=True)
class NeuralNet(Learner):
    """MLP trained on scaled features with binary cross-entropy. Scores need not sum to 1."""

    hidden: Sequence[int] = (20, 10, 5)
    n_epochs: int = 35
    batch_rows: int = 32
    steps_per_average: int = 128
    learning_rate: float = 0.001
    seed: int = 0

    def _fit(
        self, rows: DataFrame, problem: ClassificationProblem, n_rows: int
    ) -> NetworkModel:
        sizes = [problem.n_features, *self.hidden, problem.n_classes]
        layers = Layers.random(sizes, self.seed)
        moments = np.zeros((2, len(layers.weights)))
        n_blocks = math.ceil(n_rows / (self.steps_per_average * self.batch_rows))
        n_shards = min(count_shards(n_rows, _WORTHWHILE_SHARD_ROWS), n_blocks)
        history = []
        with cached(
            _pack_blocks(problem.points(rows), n_blocks, n_shards)
        ) as shards_df:
            for epochs_done in range(self.n_epochs + 1):
                n_steps = self.steps_per_average if epochs_done < self.n_epochs else 0
                training_pass = _TrainingPass(
                    layers, moments, epochs_done, n_steps, self.learning_rate, self.seed
                )
                totals = sum_over_shards(shards_df, n_shards, training_pass)
                (loss, accuracy), weights, moments = (
                    total / n_rows for total in totals
                )
                history.append(
                    EpochMetrics(epochs_done, n_rows, float(loss), float(accuracy))
                )
                layers = Layers(sizes, weights)
        return NetworkModel(problem, layers, history[1:])


@dataclass(frozen=True)
class NetworkModel(Model):
    layers: Layers
    history: Sequence[EpochMetrics]

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        layers = self.layers
        encoder = self.problem.encoder

        @arrow_udf("array<double>")
        def predict_scores(numbers: pa.Array, codes: pa.Array) -> pa.Array:
            chunks = zip(
                *[
                    _iter_batches(to_matrix(array), _CHUNK_ROWS)
                    for array in (numbers, codes)
                ]
            )
            features = (to_dense(*chunk, layers.sizes[0]) for chunk in chunks)
            # Unlike BLAS, einsum gives the same result regardless of a row's position in the batch.
            logits = [
                layers.forward(x, partial(np.einsum, "ri,io->ro"))[-1] for x in features
            ]
            return to_lists(sigmoid(np.concatenate(logits)))

        return rows.withColumn(
            "_scores", predict_scores(encoder.scaled_numbers, encoder.codes)
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        weights = self.layers.weights.tolist()
        payload = {
            "sizes": self.layers.sizes,
            "weights": weights,
            "history": self.history,
        }
        files.write_json(spark, f"{folder}/network.json", payload)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> NetworkModel:
        payload = files.read_json(spark, f"{folder}/network.json")
        layers = Layers(payload["sizes"], np.array(payload["weights"]))
        return cls(
            problem, layers, [EpochMetrics(*epoch) for epoch in payload["history"]]
        )


def get_training_history(spark: SparkSession, model: Model) -> DataFrame:
    """Return a network's mean training ``loss`` and ``accuracy`` for each epoch."""
    history = model.history if isinstance(model, NetworkModel) else []
    return create_small_dataframe(
        spark, history, "epoch int, n_train bigint, loss double, accuracy double"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _pack_blocks(points_df: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Serialize each ``block`` into one row of packed arrays, so epochs avoid per-value conversion."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        features = to_matrix(rows["numbers"]), to_matrix(rows["codes"])
        block = _Block(rows["key"].to_numpy(), *features, rows["label"].to_numpy())
        return pa.table({"block": [pack_arrays(block)]})

    bucketed_df = points_df.withColumn("number", pmod(F.hash("key"), lit(n_blocks)))
    blocks = bucketed_df.repartitionById(n_shards, "number").groupBy("number")
    return blocks.applyInArrow(pack_block, "block binary")


def _iter_batches(rows: Sequence, size: int) -> Iterator:
    return (rows[start : start + size] for start in range(0, len(rows), size))
