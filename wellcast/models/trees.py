"""Decision trees and random forests using Gini impurity, trained on unscaled features.

MLlib trains single trees and small forests; for the others see :mod:`wellcast.models.deep_forest`.
Sibling leaves that predict the same class are merged. For ``max_fit_rows`` and ``max_bins`` see
:mod:`wellcast.models.mllib`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellcast.models import mllib
from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.models.deep_forest import grow_forest

# MLlib holds the whole forest in driver memory, so it is only used up to this many possible leaves.
_MAX_LEAVES_IN_MEMORY = 2**17

_GINI = {**mllib.SETTINGS, "impurity": "gini", "cacheNodeIds": True}


@dataclass(frozen=True)
class DecisionTree(Learner):
    """Decision tree that scores a row by the class proportions of the training rows in its leaf."""

    max_depth: int = 5
    min_leaf_rows: int = 1
    max_fit_rows: int | None = mllib.MAX_FIT_ROWS
    max_bins: int = 32
    seed: int = 0

    def _fit(
        self, rows: DataFrame, problem: ClassificationProblem, n_rows: int
    ) -> TreeModel:
        classifier = DecisionTreeClassifier(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
            **_GINI,
        )
        return TreeModel(
            problem, _fit(classifier, rows, problem, n_rows, self.max_fit_rows)
        )


@dataclass(frozen=True)
class TreeModel(Model):
    tree: DecisionTreeClassificationModel

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        return _with_class_probabilities(self.tree, rows, self.problem)

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add ``_leaf``, the zero-based, left-to-right index of the leaf that each row reaches."""
        leaves_df = mllib.apply_model(
            self.tree, _with_features(rows, self.problem), leafCol="_leaf"
        )
        return leaves_df.withColumn("_leaf", col("_leaf").cast("int"))

    def write(self, spark: SparkSession, folder: str) -> None:
        self.tree.write().session(spark).save(folder)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> TreeModel:
        return cls(
            problem, DecisionTreeClassificationModel.read().session(spark).load(folder)
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest of bootstrapped trees that consider sqrt(n_features) features per split.

    Scores are class proportions averaged over the trees. All trees share each pass over the data.
    Only the hyperparameters, never the row count, determine whether trees live in memory or files.
    """

    n_trees: int = 100
    max_depth: int = 20
    max_fit_rows: int | None = None
    max_bins: int = 32
    seed: int = 0

    def _fit(
        self, rows: DataFrame, problem: ClassificationProblem, n_rows: int
    ) -> Model:
        if self.n_trees * 2**self.max_depth > _MAX_LEAVES_IN_MEMORY:
            training_df, n_train = mllib.limit_training_rows(
                rows, problem, n_rows, self.max_fit_rows
            )
            params = self.n_trees, self.max_depth, self.max_bins, self.seed
            return grow_forest(training_df, problem, n_train, *params)

        classifier = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            seed=self.seed,
            **_GINI,
        )
        return ForestModel(
            problem, _fit(classifier, rows, problem, n_rows, self.max_fit_rows)
        )


@dataclass(frozen=True)
class ForestModel(Model):
    forest: RandomForestClassificationModel

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over the trees."""
        return self.forest.featureImportances.toArray()

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        return _with_class_probabilities(self.forest, rows, self.problem)

    def write(self, spark: SparkSession, folder: str) -> None:
        self.forest.write().session(spark).save(folder)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> ForestModel:
        return cls(
            problem, RandomForestClassificationModel.read().session(spark).load(folder)
        )


def _fit(
    classifier,
    rows: DataFrame,
    problem: ClassificationProblem,
    n_rows: int,
    max_fit_rows: int | None,
):
    with mllib.examples(rows, problem, n_rows, max_fit_rows) as training_df:
        return classifier.fit(training_df)


def _with_features(rows: DataFrame, problem: ClassificationProblem) -> DataFrame:
    return rows.select("*", mllib.features(problem.encoder.unscaled_vector, problem))


def _with_class_probabilities(
    model, rows: DataFrame, problem: ClassificationProblem
) -> DataFrame:
    scored_df = mllib.apply_model(
        model, _with_features(rows, problem), probabilityCol="_shares"
    )
    return scored_df.withColumn("_scores", vector_to_array(col("_shares")))
