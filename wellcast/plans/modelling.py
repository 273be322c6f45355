"""Queries for model training, tuning, interpretation and prediction.

All queries share one holdout set: the labelled records of about 20% of the water points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from wellcast import waterpoints as wp
from wellcast.functions.hashing import assign_fold
from wellcast.functions.labels import (
    class_name,
    single_flagged_class,
    per_class,
    threshold_scores,
)
from wellcast.jobs import analysis, selection, submission, training
from wellcast.models import neighbours, tuning
from wellcast.models.network import get_training_history
from wellcast.models.store import save_model
from wellcast.models.trees import DecisionTree
from wellcast.plans.loading import unpack_upload
from wellcast.session import (
    run_concurrently,
    ensure_min_partitions,
    new_scratch_path,
    create_small_dataframe,
)
from wellcast.sources import csv
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import read_table
from wellcast.study import Study

# Number of cells the approximate neighbour search probes in addition to a record's own cell.
EXTRA_CELLS = 2


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with a shallow decision tree."""
    return Study.open(spark, data_dir).predict_holdout(wp.TREE)


def quick_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the full holdout with a shallow tree fitted on only the first training rows."""
    study = replace(Study.open(spark, data_dir), first_rows=wp.QUICK_RUN_ROWS)
    return study.predict_holdout(wp.TREE)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with the random forest."""
    return Study.open(spark, data_dir).predict_holdout(wp.FOREST)


def neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with the small neural network."""
    return Study.open(spark, data_dir).predict_holdout(wp.NETWORK)


def boosted_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with deep one-vs-rest boosted trees."""
    return Study.open(spark, data_dir).predict_holdout(wp.DEEP_BOOSTING)


def boosted_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict exactly one class per holdout record with many rounds of shallow boosted trees."""
    return Study.open(spark, data_dir).predict_holdout(
        wp.LONG_BOOSTING, always_decide=True
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each holdout record by a strict majority vote of its nearest neighbours."""
    study = Study.open(spark, data_dir)
    holdout, problem = study.holdout, study.problem
    neighbours_df = neighbours.find_nearest_neighbours(
        holdout, study.training, problem, wp.NEIGHBOURS.k
    )
    votes = per_class("votes", wp.N_CLASSES)
    majority = single_flagged_class(
        threshold_scores([try_divide(count, sum(votes)) for count in votes])
    )
    return neighbours.count_votes(holdout, neighbours_df, problem).select(
        "row_no",
        "id",
        wp.label_name().alias("actual"),
        col("nearest").alias("nearest_row_no"),
        *[count.cast("int") for count in votes],
        class_name(majority, wp.CLASSES).alias("predicted"),
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holdout record's approximate nearest neighbours. Cheaper than exact search."""
    study = Study.open(spark, data_dir)
    neighbours_df = neighbours.find_nearest_neighbours(
        study.holdout, study.training, study.problem, wp.NEIGHBOURS.k, EXTRA_CELLS
    )
    return neighbours_df.select(
        "row_no",
        "place",
        col("neighbour").alias("neighbour_row_no"),
        class_name(col("neighbour_label"), wp.CLASSES).alias("neighbour_class"),
        "squared_distance",
    )


def neural_net_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's loss and accuracy per epoch, for checking convergence."""
    return get_training_history(spark, Study.open(spark, data_dir).fit(wp.NETWORK))


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split condition, impurity and class counts of each node in the shallow tree."""
    return Study.open(spark, data_dir).tree_nodes()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's most important features."""
    return Study.open(spark, data_dir).feature_importance()


def param_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a decision tree's holdout accuracy at several depths and flag the best."""
    study = Study.open(spark, data_dir)
    trials = tuning.sweep_depths(
        wp.TREE_DEPTHS, study.training, study.holdout, study.problem
    )
    return _build_sweep_table(spark, "max_depth", trials)


def knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-NN holdout accuracy for several values of k and flag the best."""
    study = Study.open(spark, data_dir)
    sweep_args = study.training, study.holdout, study.problem
    return _build_sweep_table(
        spark, "k", tuning.sweep_neighbours(wp.NEIGHBOUR_COUNTS, *sweep_args)
    )


def boosting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout accuracy of one-vs-rest boosting at several depths and flag the best."""
    study = Study.open(spark, data_dir)
    learners = {
        depth: replace(wp.DEEP_BOOSTING, max_depth=depth)
        for depth in wp.BOOSTING_DEPTHS
    }
    trials = tuning.sweep_learners(
        learners, study.training, study.holdout, study.problem
    )
    return _build_sweep_table(spark, "max_depth", trials)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a tree's depth and leaf size on a validation set, then test only the best model."""
    study = Study.open(spark, data_dir)
    splits = [
        study.examples.filter(wp.tuning_split() == s)
        for s in ("train", "validation", "test")
    ]
    trials, test_trial = tuning.search_tree_grid(
        wp.GRID_DEPTHS, wp.GRID_LEAF_SIZES, *splits, study.problem
    )
    rows = []
    for trial in trials:
        is_best = trial.setting == test_trial.setting
        metrics = trial.accuracy, is_best, test_trial.accuracy if is_best else None
        rows.append((*trial.setting, trial.n_rows, test_trial.n_rows, *metrics))
    return create_small_dataframe(
        spark,
        rows,
        "max_depth int, min_leaf_rows int, n_validation bigint, n_test bigint, "
        "validation_accuracy double, is_best boolean, test_accuracy double",
    )


def kfold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-fold cross-validation on the shallow tree, testing each labelled record once."""
    study = Study.open(spark, data_dir)
    fold = assign_fold(col("id"), wp.N_FOLDS, wp.SEED)
    trials = tuning.cross_validate(
        wp.TREE, study.examples, fold, wp.N_FOLDS, study.problem
    )
    n_rows = sum(trial.n_rows for trial in trials)
    rows = [
        (t.setting, n_rows - t.n_rows, t.n_rows, t.n_correct, t.accuracy)
        for t in trials
    ]
    schema = (
        "fold int, n_train bigint, n_test bigint, n_correct bigint, accuracy double"
    )
    return create_small_dataframe(spark, rows, schema)


def train_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a deep tree's training and holdout accuracy to measure overfitting."""
    study = Study.open(spark, data_dir)
    model = study.fit(DecisionTree(max(wp.TREE_DEPTHS)))
    splits = {"train": study.training, "test": study.holdout}
    trials = run_concurrently(
        spark, [partial(tuning.judge, model, df, name) for name, df in splits.items()]
    )
    rows = [(t.setting, t.n_rows, t.n_correct, t.accuracy) for t in trials]
    schema = "split string, n_rows bigint, n_correct bigint, accuracy double"
    return create_small_dataframe(spark, rows, schema)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all trials and return the best holdout accuracy for each of the five model families."""
    study = Study.open(spark, data_dir)
    VersionedOutput(spark, new_scratch_path(spark, "model-trials")).write(
        study.model_trials()
    )
    return study.compare_models()


def refit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the forest on all labelled records and write a submission for the unlabelled ones."""
    study = Study.open(spark, data_dir)
    unlabelled = read_table(spark, data_dir, "test_values")
    return submission.refit_and_submit(
        study, unlabelled, new_scratch_path(spark, "submission")
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score using only the saved copy.

    ``status_before_save`` holds the original model's prediction, to verify the save/load round trip.
    """
    scratch_dir = new_scratch_path(spark, "scoring")
    unlabelled = read_table(spark, data_dir, "test_values")
    original_model = training.train_model(
        Study.open(spark, data_dir), f"{scratch_dir}/model"
    )
    scored = training.score_records(
        unlabelled, f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    )
    original_predictions = submission.predict(original_model, unlabelled).select(
        "row_no", col("status_group").alias("status_before_save")
    )
    return scored.join(original_predictions, "row_no")


def csv_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission for the unlabelled water points from the three CSV uploads."""
    label_lines = read_table(spark, data_dir, "upload_label_lines")
    unpack_tasks = [
        partial(unpack_upload, spark, data_dir, "upload_training_lines"),
        # Deduplication keeps the first label per id, so line order must be preserved across files.
        partial(csv.write_in_order, label_lines, new_scratch_path(spark, "labels-csv")),
        partial(unpack_upload, spark, data_dir, "upload_test_lines"),
    ]
    paths = run_concurrently(spark, unpack_tasks)
    return submission.csv_to_submission(
        spark, *paths, new_scratch_path(spark, "submission")
    )


def best_model_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records, select the best model on a validation set, and submit its predictions."""
    names = "training_values", "training_labels", "test_values"
    tables = [read_table(spark, data_dir, name) for name in names]
    return selection.submit_best_model(*tables, new_scratch_path(spark, "best-model"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads and reports, retrain the forest, and promote it if it performs better."""
    scratch_dir = new_scratch_path(spark, "retraining")
    baseline_study = Study.open(spark, data_dir)
    names = "upload_training_lines", "upload_label_lines", "status_reports"
    incoming_dfs = [
        ensure_min_partitions(read_table(spark, data_dir, name)) for name in names
    ]
    tasks = [
        lambda: save_model(spark, baseline_study.forest, f"{scratch_dir}/model"),
        lambda: selection.merge_new_data(baseline_study, *incoming_dfs, scratch_dir),
    ]
    _, updated_study = run_concurrently(spark, tasks)
    return selection.retrain_and_promote(
        updated_study, f"{scratch_dir}/model", scratch_dir
    )


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and list the outputs it wrote."""
    return analysis.run_analysis(spark, data_dir, new_scratch_path(spark, "analysis"))


def _build_sweep_table(
    spark: SparkSession, setting: str, trials: Sequence[tuning.Trial]
) -> DataFrame:
    best = tuning.select_best_trial(trials)
    rows = [(t.setting, t.n_rows, t.n_correct, t.accuracy, t is best) for t in trials]
    schema = f"{setting} int, n_holdout bigint, n_correct bigint, accuracy double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)
