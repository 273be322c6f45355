"""Base classes shared by all learners and models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from wellcast.functions.labels import (
    class_name,
    argmax_class,
    single_flagged_class,
    per_class,
    threshold_scores,
)
from wellcast.operators.features import FeatureEncoder
from wellcast.sources.tables import require_columns


@dataclass(frozen=True)
class ClassificationProblem:
    """The features and target classes of a classification task.

    ``key`` names a unique integer column, and ``label`` names the class index column.
    """

    encoder: FeatureEncoder
    classes: Sequence[str]
    key: str
    label: str = "label"

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    @property
    def n_features(self) -> int:
        return len(self.encoder.names)

    def points(self, df: DataFrame, labelled: bool = True) -> DataFrame:
        """Project rows to the compact task input: ``key``, scaled ``numbers`` and ``codes``."""
        return df.select(
            col(self.key).cast("bigint").alias("key"),
            self.encoder.scaled_numbers.alias("numbers"),
            self.encoder.codes.alias("codes"),
            *([col(self.label).cast("int").alias("label")] if labelled else []),
        )


@dataclass(frozen=True)
class Model(ABC):
    """A fitted classifier. It includes its feature definitions, so it can score raw rows."""

    problem: ClassificationProblem

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score_0``, ``score_1``, etc. Rows with nulls or unseen categories are kept."""
        require_columns(df, self.problem.encoder.spec.inputs, "rows to score")
        scores = {
            f"score_{i}": col("_scores")[i] for i in range(self.problem.n_classes)
        }
        return self._with_scores(df).withColumns(scores).select(*df.columns, *scores)

    def best_class(self) -> Column:
        """Return the highest-scoring class name for scored rows. Ties go to the lowest index."""
        scores = per_class("score", self.problem.n_classes)
        return class_name(argmax_class(scores), self.problem.classes)

    def sure_class(self) -> Column:
        """Return the class name for scored rows where exactly one score exceeds 0.5, else null."""
        flags = threshold_scores(per_class("score", self.problem.n_classes))
        return class_name(single_flagged_class(flags), self.problem.classes)

    @abstractmethod
    def _with_scores(self, df: DataFrame) -> DataFrame:
        """Add the ``_scores`` array column."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted model to a new folder."""

    @classmethod
    @abstractmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> Model:
        """Load a model saved by :meth:`write`."""


class Learner(ABC):
    """An estimator holding the hyperparameters for one model type."""

    def fit(self, df: DataFrame, problem: ClassificationProblem) -> Model:
        """Fit on labelled rows. ``df`` is scanned repeatedly, so materialize or cache it first."""
        required_cols = [problem.key, problem.label, *problem.encoder.spec.inputs]
        n_rows = require_columns(df, required_cols, "training rows").count()
        return self._fit(df, problem, n_rows) if n_rows else UniformModel(problem)

    @abstractmethod
    def _fit(self, df: DataFrame, problem: ClassificationProblem, n_rows: int) -> Model:
        """Fit a model on a non-empty DataFrame."""


@dataclass(frozen=True)
class UniformModel(Model):
    """Fallback for empty training data that gives every class the same score."""

    def _with_scores(self, df: DataFrame) -> DataFrame:
        n_classes = self.problem.n_classes
        return df.withColumn("_scores", array_repeat(lit(1 / n_classes), n_classes))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Do nothing, as there are no fitted parameters to save."""

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> UniformModel:
        return cls(problem)
