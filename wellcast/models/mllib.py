"""Helpers to prepare training data for MLlib's tree estimators and apply the fitted models.

MLlib grows a tree level by level, using histograms aggregated over all partitions. It places split
thresholds at ``max_bins`` quantiles. Missing numeric values are imputed with 0.

Deep trees grow with the training data, and the model is sent to every scoring task. The tree
learners therefore train on at most ``max_fit_rows`` labelled rows, sampled by the hash of their key.
``None`` uses all rows, which suits shallow trees at any data size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    lit,
    when,
    zeroifnull,
)

from wellcast.models.base import ClassificationProblem
from wellcast.models.shards import count_shards, repartition_into_shards
from wellcast.operators.sampling import sample_at_most
from wellcast.session import cached, get_shared_folder

MAX_FIT_ROWS = 1_000_000

SETTINGS = {"featuresCol": "_features", "labelCol": "_label"}

_WORTHWHILE_SHARD_ROWS = 10_000


def features(vector: Column, problem: ClassificationProblem) -> Column:
    metadata = {"ml_attr": {"num_attrs": problem.n_features}}
    return array_to_vector(vector).alias("_features", metadata=metadata)


def label(class_id: Column, n_classes: int) -> Column:
    # Declare the number of classes so that those absent from the training data still get a score.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return class_id.cast("double").alias("_label", metadata=metadata)


def limit_training_rows(
    rows: DataFrame,
    problem: ClassificationProblem,
    n_rows: int,
    max_fit_rows: int | None,
) -> tuple[DataFrame, int]:
    """Sample at most ``max_fit_rows`` rows and return the sample with its row count."""
    sample_size = min(n_rows, max_fit_rows or n_rows)
    return sample_at_most(rows, sample_size, n_rows, problem.key, seed=0), sample_size


@contextmanager
def examples(
    rows: DataFrame,
    problem: ClassificationProblem,
    n_rows: int,
    max_fit_rows: int | None,
) -> Iterator[DataFrame]:
    """Yield training labels and unscaled features, partitioned by key alone for reproducibility.

    Only the compact form is shuffled and cached. Categories are one-hot encoded as MLlib reads them.
    """
    # MLlib only truncates the lineage of its per-row state if a checkpoint directory is set.
    get_shared_folder(rows.sparkSession)
    sampled_df, sample_size = limit_training_rows(rows, problem, n_rows, max_fit_rows)
    spec = problem.encoder.spec
    vocabulary = problem.encoder.vocabulary
    numeric_cols = {
        f"_number_{i}": value for i, value in enumerate(spec.unscaled().values())
    }
    categorical_cols = {f"_code_{i}": code for i, code in enumerate(vocabulary.codes())}
    compact_df = sampled_df.withColumns(numeric_cols | categorical_cols).select(
        problem.key, problem.label, *numeric_cols, *categorical_cols
    )
    vector = concat(
        array(*[zeroifnull(col(name).cast("double")) for name in numeric_cols]),
        *map(
            _one_hot_encode,
            categorical_cols,
            vocabulary.offsets.values(),
            map(len, vocabulary.values.values()),
        ),
    )
    with cached(
        repartition_into_shards(
            compact_df, problem.key, get_num_fit_tasks(sample_size)
        ).drop(problem.key)
    ) as cached_df:
        yield cached_df.select(
            label(col(problem.label), problem.n_classes), features(vector, problem)
        )


def get_num_fit_tasks(n_rows: int) -> int:
    """Return the number of tasks to use for each training pass."""
    return count_shards(n_rows, _WORTHWHILE_SHARD_ROWS)


def apply_model(model, rows: DataFrame, **output: str) -> DataFrame:
    """Transform ``rows`` with the model, adding only the columns named in ``output``."""
    output_params = ["predictionCol", "rawPredictionCol", "probabilityCol", "leafCol"]
    return model.transform(
        rows, {model.getParam(name): output.get(name, "") for name in output_params}
    )


def _one_hot_encode(code: str, first: int, size: int) -> Column:
    """One-hot encode a column of category codes. Code -1 produces all zeros."""
    index, zero = col(code) - first, lit(0.0)
    before = array_repeat(zero, index)
    after = array_repeat(zero, size - 1 - index)
    one_hot = concat(before, array(lit(1.0)), after)
    return when(col(code) < 0, array_repeat(zero, size)).otherwise(one_hot)
