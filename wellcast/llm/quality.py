"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it fully. Each chunk passes through a
convolution, max pooling and a hidden layer to produce an embedding. The embeddings are mean- and
max-pooled across chunks to predict one probability, so the score reflects both the text as a whole
and any single low-quality passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from wellcast.functions.hashing import shuffle_key
from wellcast.llm.arrays import lengths_to_offsets, utf8_bytes
from wellcast.operators.sampling import sample_at_most
from wellcast.operators.skew import MAX_BROADCAST_ROWS
from wellcast.session import materialize
from wellcast.sources import files

CHUNK_BYTES = 128
# The chunk overlap exceeds the filter width, so every filter window fits entirely in some chunk.
STRIDE = 120
FILTER_BYTES = 5
N_FILTERS = 32
N_HIDDEN = 16

# Padding token, outside the byte range, for texts shorter than one chunk.
_PADDING = 256

_BATCH_ROWS = 32
_BATCH_CHUNKS = 4
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class QualityModel:
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 8000,
        chunks_per_row: int = 16,
        n_steps: int = 600,
        seed: int = 0,
    ) -> QualityModel:
        """Train on documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

        Randomly samples at most ``max_rows`` labelled rows and collects ``chunks_per_row`` evenly
        spaced chunks from each (33 MB by default). Other label values and null ids are ignored, and
        multiple labels for an id are averaged. With no training examples, the model scores every
        text 0.5.
        """
        if not 0 < max_rows <= MAX_BROADCAST_ROWS:
            raise ValueError(
                f"The sample must have between 1 and {MAX_BROADCAST_ROWS} rows."
            )
        labelled = materialize(
            labels.filter(col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(avg(label_col).alias("target"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = sample_at_most(
            labelled, max_rows, labelled.count(), "doc_id", seed
        )
        sort_key = shuffle_key(col("doc_id"), seed)

        @arrow_udf("binary")
        def sample_chunks(texts: pa.Array) -> pa.Array:
            content, offsets = utf8_bytes(texts)
            chunk_offsets = np.linspace(
                0, np.diff(offsets) - CHUNK_BYTES, chunks_per_row, axis=1
            )
            text_indices = np.repeat(np.arange(len(texts)), chunks_per_row)
            chunks = _extract_chunks(
                content, offsets, text_indices, chunk_offsets.ravel().astype(np.int64)
            )
            return pa.array(
                [row.tobytes() for row in chunks.reshape(len(texts), -1)], pa.binary()
            )

        sample = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                sort_key.alias("draw"), "target", sample_chunks("text").alias("chunks")
            )
            .orderBy("draw", "chunks")
            .limit(max_rows)
            .toArrow()
        )
        chunks = np.frombuffer(b"".join(sample["chunks"].to_pylist()), np.uint16)
        chunks = chunks.reshape(-1, chunks_per_row, CHUNK_BYTES)
        return _train(
            chunks, sample["target"].to_numpy(), n_steps, np.random.default_rng(seed)
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file for reuse on unlabelled corpora."""
        files.write_json(
            spark, path, {name: weight.tolist() for name, weight in vars(self).items()}
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> QualityModel:
        weights = {
            name: np.array(weight)
            for name, weight in files.read_json(spark, path).items()
        }
        return cls(weights.pop("filters").astype(np.float32), **weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, using the full text and no other column.

        Null and empty texts are scored as one padding chunk, and identical texts score the same.
        Long texts are processed in batches of chunks. Requires no shuffle. Empty input returns no
        rows.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return docs.withColumn("score", predict_probability("text"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        content, offsets = utf8_bytes(texts)
        n_chunks = 1 - (-np.maximum(np.diff(offsets) - CHUNK_BYTES, 0) // STRIDE)
        first_chunk = lengths_to_offsets(n_chunks)
        sums, maxima = np.zeros((2, len(texts), N_HIDDEN))
        for start in range(0, first_chunk[-1], 64):
            chunk_indices = np.arange(start, min(start + 64, first_chunk[-1]))
            text_indices = np.searchsorted(first_chunk, chunk_indices, side="right") - 1
            chunks = _extract_chunks(
                content,
                offsets,
                text_indices,
                (chunk_indices - first_chunk[text_indices]) * STRIDE,
            )
            embeddings = self._describe(self._convolve(chunks).max(axis=0))
            run_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            batch_rows = text_indices[run_starts]
            sums[batch_rows] += np.add.reduceat(embeddings, run_starts)
            maxima[batch_rows] = np.maximum(
                maxima[batch_rows], np.maximum.reduceat(embeddings, run_starts)
            )
        # Round off floating-point differences caused by how chunks are split into batches.
        return self._decide(np.hstack([sums / n_chunks[:, None], maxima])).round(9)

    def gradients(self, chunks: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in field order. Examples need equal chunk counts."""
        n_rows, n_chunks, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        embeddings = self._describe(pooled).reshape(n_rows, n_chunks, N_HIDDEN)
        features = np.hstack([embeddings.mean(axis=1), embeddings.max(axis=1)])

        grad_logits = (self._decide(features) - targets) / n_rows
        grad_mean, grad_max = np.split(
            grad_logits[:, None, None] * self.output, 2, axis=2
        )
        is_max = np.arange(n_chunks)[:, None] == embeddings.argmax(
            axis=1, keepdims=True
        )
        grad_hidden = (
            (grad_mean / n_chunks + grad_max * is_max) * (embeddings > 0)
        ).reshape(-1, N_HIDDEN)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling propagates gradients only to the bytes at each filter's peak activation.
        peak_positions = (activations == pooled).argmax(axis=0)
        grad_filters = np.zeros(self.filters.shape)
        for tap, grad_tap in enumerate(grad_filters):
            symbols = np.take_along_axis(chunks, peak_positions + tap, axis=1)
            np.add.at(grad_tap, (symbols, np.arange(N_FILTERS)), grad_pooled)
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            features.T @ grad_logits,
            grad_logits.sum(),
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return convolution activations with shape (positions, chunks, filters)."""
        symbols = chunks.T.astype(np.intp, order="C")
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        activations = self.filters[0].take(symbols[:n_positions], axis=0)
        for tap in range(1, FILTER_BYTES):
            activations += self.filters[tap].take(
                symbols[tap : tap + n_positions], axis=0
            )
        return activations

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _decide(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((features @ self.output + self.output_bias) / 2)) / 2


def _extract_chunks(
    content: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
    chunk_offsets: np.ndarray,
) -> np.ndarray:
    """Extract a chunk at each offset within its text, shifted back if it would overrun the end."""
    ends = offsets[text_indices + 1]
    starts = np.maximum(
        np.minimum(offsets[text_indices] + chunk_offsets, ends - CHUNK_BYTES),
        offsets[text_indices],
    )
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, _PADDING, np.uint16)
    chunks[in_bounds] = content[positions[in_bounds]]
    return chunks


def _train(
    chunks: np.ndarray, targets: np.ndarray, n_steps: int, rng: np.random.Generator
) -> QualityModel:
    """Train with Adam and linear learning rate decay on random mini-batches of rows and chunks."""
    model = QualityModel(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, _PADDING + 1, N_FILTERS)).astype(
            np.float32
        ),
        hidden=rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        hidden_bias=np.full(N_HIDDEN, 0.5),
        output=np.zeros(2 * N_HIDDEN),
        output_bias=np.zeros(1),
    )
    weights = list(vars(model).values())
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, n_steps + 1 if len(targets) else 0):
        row_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        chunk_indices = rng.integers(chunks.shape[1], size=(_BATCH_ROWS, _BATCH_CHUNKS))
        gradients = model.gradients(
            chunks[row_indices[:, None], chunk_indices], targets[row_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
        learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
