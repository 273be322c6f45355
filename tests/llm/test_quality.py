from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from wellcast.llm import quality
from wellcast.llm.quality import QualityModel

LABEL_SCHEMA = "doc_id long, quality int"


def shouting(seed, n_words):
    return prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    bodies = [(prose if seed % 3 else shouting)(seed, 5 + seed) for seed in range(90)]
    texts = [f"{prose(-seed, seed // 2)} {body}" for seed, body in enumerate(bodies)]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(90)]
    edge_case_labels = [(1, 1), (2, None), (None, 0), (4, 7), (1000, 0), (90, 1)]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return QualityModel.fit(*examples, n_steps=60)


def reference_score(model, text):
    text_bytes = list((text or "").encode())
    last_start = max(len(text_bytes) - quality.CHUNK_BYTES, 0)
    chunk_features = []
    for start in [*range(0, last_start, quality.STRIDE), last_start]:
        chunk = (text_bytes[start:] + [256] * quality.CHUNK_BYTES)[
            : quality.CHUNK_BYTES
        ]
        taps = np.arange(quality.FILTER_BYTES)
        windows = np.lib.stride_tricks.sliding_window_view(chunk, quality.FILTER_BYTES)
        pooled = np.max(
            [model.filters[taps, window].sum(axis=0) for window in windows], axis=0
        )
        chunk_features.append(np.maximum(pooled @ model.hidden + model.hidden_bias, 0))
    doc_features = np.r_[
        np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)
    ]
    return 1 / (1 + np.exp(-doc_features @ model.output - model.output_bias[0]))


def test_classifies_unseen_texts(model):
    assert (
        min(model.probabilities(pa.array([prose(-n, 10 * n) for n in range(1, 30)])))
        > 0.7
    )
    assert (
        max(model.probabilities(pa.array([shouting(-n, 10 * n) for n in range(1, 30)])))
        < 0.3
    )


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["a" * n for n in (127, 128, 129, 248, 249)],
        prose(0, 1500),
    ]
    scored_df = model.score(with_conflicting_columns(documents(spark, texts))).orderBy(
        "doc_id"
    )
    expected = [reference_score(model, text) for text in texts]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )


def test_long_text_is_scored_without_truncation(model):
    text = prose(0, 200_000)
    clean_score, noisy_score = model.probabilities(
        pa.array([text, text + shouting(1, 400_000)])
    )
    assert noisy_score < 0.5 < clean_score


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    model = replace(model, filters=rng.normal(0, 0.1, model.filters.shape))
    model = replace(model, output=rng.normal(0, 0.2, model.output.shape))
    chunks = rng.integers(257, size=(4, 3, quality.CHUNK_BYTES))
    targets = np.array([0.0, 1.0, 1.0, 0.5])

    def compute_loss(perturbed_model):
        pooled = perturbed_model._convolve(chunks.reshape(12, -1)).max(axis=0)
        features = perturbed_model._describe(pooled).reshape(4, 3, -1)
        probs = perturbed_model._decide(
            np.hstack([features.mean(axis=1), features.max(axis=1)])
        )
        return -np.mean(targets * np.log(probs) + (1 - targets) * np.log(1 - probs))

    for (name, weights), gradient in zip(
        vars(model).items(), model.gradients(chunks, targets)
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            compute_loss(replace(model, **{name: weights + s})) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    baseline = QualityModel.fit(docs, labels, max_rows=20, n_steps=3)
    repartitioned = QualityModel.fit(
        docs.repartition(3), labels.repartition(5), max_rows=20, n_steps=3
    )
    assert np.array_equal(baseline.filters, repartitioned.filters)


def test_scores_default_to_one_half_without_labels(examples):
    docs, labels = examples
    scored_df = QualityModel.fit(docs, labels.limit(0)).score(docs)
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    texts = pa.array([*EDGE_CASE_TEXTS, prose(99, 300), shouting(99, 300)])
    model.write(spark, path := f"{tmp_path}/quality.json")
    loaded_model = QualityModel.read(spark, path)
    assert np.array_equal(loaded_model.probabilities(texts), model.probabilities(texts))
