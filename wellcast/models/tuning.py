"""Hyperparameter tuning and evaluation on held-out data.

A row is correct only if its true class is the only one that scores above 0.5. Sweeps reuse their
most expensive step: all depths come from one tree, and all neighbour counts from one search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, when

from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.models.deep_single_tree import DeepTree, DeepTreeModel
from wellcast.models.explain import load_root_node
from wellcast.models.mllib import get_num_fit_tasks
from wellcast.models.neighbours import find_nearest_neighbours
from wellcast.models.trees import DecisionTree, TreeModel
from wellcast.operators.distributions import compute_class_balance
from wellcast.operators.evaluation import exact_match_accuracy
from wellcast.session import run_concurrently


@dataclass(frozen=True)
class Trial:
    """The number of evaluated and correctly classified rows for one hyperparameter setting.

    ``model`` is retained if it was fitted specifically for this setting.
    """

    setting: Any
    n_rows: int
    n_correct: int
    model: Model | None = field(default=None, compare=False, repr=False)

    @property
    def accuracy(self) -> float | None:
        return self.n_correct / self.n_rows if self.n_rows else None


def select_best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the trial with the most correct predictions, preferring the earliest on ties."""
    return max(trials, key=lambda trial: trial.n_correct)


def judge(model: Model, rows: DataFrame, setting: Any = None) -> Trial:
    problem = model.problem
    metrics = exact_match_accuracy(
        model.score(rows), problem.label, problem.n_classes
    ).first()
    return Trial(setting, metrics.n_judged, metrics.n_correct, model)


def sweep_learners(
    learners: Mapping[Any, Learner],
    train_df: DataFrame,
    holdout_df: DataFrame,
    problem: ClassificationProblem,
) -> list[Trial]:
    """Fit one learner per setting concurrently and evaluate each on the same holdout set."""

    def run_trial(setting: Any, learner: Learner) -> Trial:
        return judge(learner.fit(train_df, problem), holdout_df, setting)

    return run_concurrently(
        train_df.sparkSession, [partial(run_trial, *item) for item in learners.items()]
    )


def evaluate_depths(
    model: Model, rows: DataFrame, depths: Sequence[int]
) -> list[Trial]:
    """Evaluate each maximum depth by truncating one tree that was fitted at least as deep.

    For an MLlib tree, a single pass counts rows per leaf and class, so the collected result is no
    larger than the tree.
    """
    if isinstance(model, DeepTreeModel):
        return _evaluate_stored_depths(model, rows, depths)
    if not isinstance(model, TreeModel):
        trial = judge(model, rows)
        return [replace(trial, setting=depth) for depth in depths]

    problem = model.problem
    root = load_root_node(rows.sparkSession, model)
    leaf_counts_df = compute_class_balance(
        model.with_leaves(rows), ["_leaf"], problem.label, problem.n_classes
    )
    eval_counts = np.zeros((root.n_fitted_leaves, problem.n_classes), np.int64)
    for leaf, _, *class_counts in leaf_counts_df.collect():
        eval_counts[leaf] = class_counts

    def trial(depth: int) -> Trial:
        leaves = root.cut_at(depth).leaves()
        train_counts = np.array([leaf.counts for leaf in leaves])
        is_majority = 2 * train_counts > train_counts.sum(axis=1, keepdims=True)
        correct_mask = np.repeat(
            is_majority, [leaf.n_fitted_leaves for leaf in leaves], axis=0
        )
        return Trial(
            depth, int(eval_counts.sum()), int(eval_counts[correct_mask].sum())
        )

    return [trial(depth) for depth in depths]


def sweep_depths(
    depths: Sequence[int],
    train_df: DataFrame,
    holdout_df: DataFrame,
    problem: ClassificationProblem,
) -> list[Trial]:
    """Fit a decision tree on the full training set and evaluate it at each maximum depth."""
    return evaluate_depths(
        DeepTree(max(depths)).fit(train_df, problem), holdout_df, depths
    )


def sweep_neighbours(
    k_values: Sequence[int],
    train_df: DataFrame,
    holdout_df: DataFrame,
    problem: ClassificationProblem,
) -> list[Trial]:
    """Evaluate the k-nearest-neighbours majority vote for each value of k."""
    neighbours_df = find_nearest_neighbours(
        holdout_df, train_df, problem, max(k_values)
    )
    vote = when(col("neighbour_label") == col(problem.label), 1).otherwise(-1)
    margins = array(*[F.sum(when(col("place") <= k, vote)) for k in k_values]).alias(
        "leads"
    )
    n_rows, *n_correct = (
        holdout_df.select(problem.key, problem.label)
        .join(neighbours_df, problem.key, "left")
        .groupBy(problem.key)
        .agg(margins)
        .agg(count("*"), *[count_if(col("leads")[i] > 0) for i in range(len(k_values))])
        .first()
    )
    return [Trial(k, n_rows, correct) for k, correct in zip(k_values, n_correct)]


def search_tree_grid(
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
    train_df: DataFrame,
    validation_df: DataFrame,
    test_df: DataFrame,
    problem: ClassificationProblem,
) -> tuple[list[Trial], Trial]:
    """Evaluate each ``(depth, leaf size)`` on the validation set, then the best on the test set."""

    def fit_and_evaluate(leaf_size: int) -> tuple[Model, list[Trial]]:
        model = DecisionTree(max(depths), leaf_size).fit(train_df, problem)
        trials = evaluate_depths(model, validation_df, depths)
        return model, [
            replace(trial, setting=(trial.setting, leaf_size)) for trial in trials
        ]

    results = run_concurrently(
        train_df.sparkSession, [partial(fit_and_evaluate, size) for size in leaf_sizes]
    )
    grid = sorted(
        (trial for _, trials in results for trial in trials), key=lambda t: t.setting
    )
    depth, leaf_size = best_setting = select_best_trial(grid).setting
    model, _ = results[list(leaf_sizes).index(leaf_size)]
    return grid, replace(
        evaluate_depths(model, test_df, [depth])[0], setting=best_setting
    )


def cross_validate(
    learner: Learner,
    rows: DataFrame,
    fold: Column,
    n_folds: int,
    problem: ClassificationProblem,
) -> list[Trial]:
    """Evaluate each fold (numbered from 0) with a model trained on the remaining folds.

    Each fit caches its own training data, so concurrency is capped at the number of fits needed
    to saturate the cores.
    """

    def evaluate_fold(fold_idx: int) -> Trial:
        model = learner.fit(rows.filter(fold != fold_idx), problem)
        return judge(model, rows.filter(fold == fold_idx), fold_idx)

    spark = rows.sparkSession
    jobs = [partial(evaluate_fold, fold_idx) for fold_idx in range(n_folds)]
    concurrency = math.ceil(
        spark.sparkContext.defaultParallelism / get_num_fit_tasks(rows.count())
    )
    return [
        result
        for batch in batched(jobs, concurrency)
        for result in run_concurrently(spark, batch)
    ]


def _evaluate_stored_depths(
    model: DeepTreeModel, rows: DataFrame, depths: Sequence[int]
) -> list[Trial]:
    label = col(model.problem.label).cast("int")
    n_classes = model.problem.n_classes
    labelled_df = rows.filter(label.between(0, n_classes - 1))
    scored_df = labelled_df.withColumn(
        "_scores", model.scores_at(rows.sparkSession, depths)
    )
    label_scores = [get("_scores", label + i * n_classes) for i in range(len(depths))]
    n_rows, *n_correct = scored_df.agg(
        count("*"), *[count_if(s > 0.5) for s in label_scores]
    ).first()
    return [Trial(depth, n_rows, correct) for depth, correct in zip(depths, n_correct)]
