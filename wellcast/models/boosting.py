"""Multiclass gradient-boosted trees, trained on scaled features.

Each class has a one-vs-rest logistic model that gains one tree per iteration. Splits and leaf
values are computed from the current gradients of all rows, and all classes share each pass over
the data; see :mod:`wellcast.models.shallow_boosting` and
:mod:`wellcast.models.deep_boosting`. For ``max_fit_rows`` and ``max_bins`` see
:mod:`wellcast.models.mllib`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, transform

from wellcast.models import deep_boosting, mllib, shallow_boosting
from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.models.bins import Bins
from wellcast.models.deep_trees import copy_trees, score_binned_features
from wellcast.session import new_scratch_path
from wellcast.sources import files

# Up to this depth, the histograms for a whole tree level are small enough to collect to the driver.
_MAX_SHALLOW_DEPTH = 6


@dataclass(frozen=True)
class Boosting(Learner):
    """Estimator for gradient-boosted trees.

    With ``one_vs_rest``, scores are independent per-class probabilities that need not sum to 1.
    Otherwise, they are normalized to sum to 1.
    """

    max_depth: int = 5
    n_iterations: int = 100
    learning_rate: float = 0.1
    one_vs_rest: bool = False
    min_leaf_rows: int = 1
    column_share: float = 1.0
    max_fit_rows: int | None = None
    max_bins: int = 32
    seed: int = 0

    def _fit(self, df: DataFrame, problem: ClassificationProblem, n_rows: int) -> Model:
        if not (0 < self.learning_rate <= 1 and 0 < self.column_share <= 1):
            raise ValueError(
                "The learning rate and the column share must be above 0, up to 1."
            )
        if (
            not 0 <= self.max_depth <= 30
            or min(self.n_iterations, self.min_leaf_rows) < 1
        ):
            raise ValueError(
                "The depth must be 0 to 30, and iterations and leaf rows 1 or more."
            )
        df, n_rows = mllib.limit_training_rows(df, problem, n_rows, self.max_fit_rows)
        bins = Bins.fit(
            df, problem, problem.encoder.scaled_numbers, n_rows, self.max_bins
        )
        weights = [1.0, *[float(self.learning_rate)] * (self.n_iterations - 1)]
        fit_args = (
            df,
            problem,
            n_rows,
            bins,
            weights,
            self.max_depth,
            self.min_leaf_rows,
        )
        if 0 < self.max_depth <= _MAX_SHALLOW_DEPTH and self.column_share == 1:
            return BoostedModel(
                problem, shallow_boosting.boost(*fit_args), self.one_vs_rest
            )

        folder = new_scratch_path(df.sparkSession, "boosting")
        shapes = deep_boosting.fit_boosted_trees(
            *fit_args, self.column_share, self.seed, folder
        ).tolist()
        return DeepBoostedModel(
            problem, bins, folder, weights, shapes, self.one_vs_rest
        )


@dataclass(frozen=True)
class BoostedModel(Model):
    per_class: Sequence[GBTClassificationModel]
    one_vs_rest: bool

    def _with_scores(self, df: DataFrame) -> DataFrame:
        scored_df = df.select(
            "*", mllib.features(self.problem.encoder.scaled_vector, self.problem)
        )
        margin_cols = [
            f"_margins_{class_idx}" for class_idx in range(len(self.per_class))
        ]
        for name, model in zip(margin_cols, self.per_class):
            scored_df = mllib.apply_model(model, scored_df, rawPredictionCol=name)
        margins = [vector_to_array(col(name))[1] for name in margin_cols]
        return _with_probabilities(scored_df, margins, self.one_vs_rest)

    def write(self, spark: SparkSession, folder: str) -> None:
        for class_idx, model in enumerate(self.per_class):
            model.write().session(spark).save(f"{folder}/class-{class_idx}")
        files.write_json(
            spark, f"{folder}/boosting.json", {"one_vs_rest": self.one_vs_rest}
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> BoostedModel:
        reader = GBTClassificationModel.read().session(spark)
        class_models = [
            reader.load(f"{folder}/class-{class_idx}")
            for class_idx in range(problem.n_classes)
        ]
        return cls(
            problem, class_models, **files.read_json(spark, f"{folder}/boosting.json")
        )


class TreeShape(NamedTuple):
    """Node count and depth of a stored tree. Field names match MLlib's tree API."""

    numNodes: int
    depth: int


class ClassTrees(NamedTuple):
    trees: Sequence[TreeShape]


@dataclass(frozen=True)
class DeepBoostedModel(Model):
    """Boosted trees stored in ``folder``. New models use scratch storage, so save to keep them."""

    bins: Bins
    folder: str
    weights: Sequence[float]
    shapes: Sequence[Sequence[Sequence[int]]]
    one_vs_rest: bool

    @property
    def per_class(self) -> list[ClassTrees]:
        return [
            ClassTrees([TreeShape(*shape) for shape in class_shapes])
            for class_shapes in zip(*self.shapes)
        ]

    def _with_scores(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        encoder = self.problem.encoder
        n_classes = self.problem.n_classes
        tree_files = [
            deep_boosting.list_iteration_files(spark, self.folder, iteration, n_classes)
            for iteration in range(len(self.weights))
        ]
        compute_margins = partial(deep_boosting.margins, tree_files, self.weights)
        margins = score_binned_features(
            self.bins, encoder.scaled_numbers, encoder.codes, compute_margins
        )
        class_margins = [col("_margins")[class_idx] for class_idx in range(n_classes)]
        return _with_probabilities(
            df.withColumn("_margins", margins), class_margins, self.one_vs_rest
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        copy_trees(spark, self.folder, f"{folder}/trees", by=["iteration"])
        metadata = {
            "weights": self.weights,
            "shapes": self.shapes,
            "one_vs_rest": self.one_vs_rest,
        }
        files.write_json(
            spark, f"{folder}/boosting.json", {"bins": self.bins.to_dict(), **metadata}
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> DeepBoostedModel:
        metadata = files.read_json(spark, f"{folder}/boosting.json")
        bins = Bins.from_dict(metadata.pop("bins"))
        return cls(problem, bins, f"{folder}/trees", **metadata)


def _with_probabilities(
    df: DataFrame, margins: Sequence[Column], one_vs_rest: bool
) -> DataFrame:
    # A margin is half the log-odds.
    scored_df = df.withColumn(
        "_scores", array(*[1 / (1 + exp(-2 * margin)) for margin in margins])
    )
    if one_vs_rest:
        return scored_df
    total = sum(col("_scores")[class_idx] for class_idx in range(len(margins)))
    return scored_df.withColumn(
        "_scores", transform("_scores", lambda probability: probability / total)
    )
