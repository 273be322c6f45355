"""Test the model queries with their production hyperparameters, evaluating on held-out data."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_declared_columns, run_sql
from wellcast import waterpoints as wp
from wellcast.plans import modelling, modelling_sql, preparation, streams
from wellcast.plans.catalog import get_equivalent_sql, discover_queries
from wellcast.sources import csv
from wellcast.sources.tables import read_table
from wellcast.study import Study

SCORES = ["score_0", "score_1", "score_2"]
QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if not get_equivalent_sql(query)
]


def assert_dry_predicted_non_functional(predictions):
    is_dry = predictions["quantity_group"] == "dry"
    assert predictions["status_group"][is_dry].mode()[0] == "non functional"
    assert predictions["status_group"][~is_dry].mode()[0] == "functional"


@pytest.fixture(scope="module")
def shape(spark, medium_dir):
    return {
        row.split: row for row in preparation.split_shape(spark, medium_dir).collect()
    }


@pytest.fixture(scope="module")
def guessing(shape):
    """Return the baseline accuracy of always predicting the majority class."""
    return shape["test"].n_0 / shape["test"].n_rows


@pytest.mark.parametrize(
    ("query", "adds_up"),
    [
        (modelling.decision_tree, True),
        (modelling.random_forest, True),
        pytest.param(modelling.boosted_multiclass, True, marks=pytest.mark.slow),
        (modelling.boosted_ovr, False),
        (modelling.neural_net, False),
    ],
)
def test_holdout_predictions_beat_guessing(
    spark, medium_dir, shape, guessing, query, adds_up
):
    result = query(spark, medium_dir).toPandas()
    scores = result[SCORES].to_numpy()
    assert result["row_no"].is_unique and len(result) == shape["test"].n_rows
    assert (result["predicted"] == result["actual"]).mean() > guessing + 0.15
    assert np.allclose(scores.sum(axis=1), 1) == adds_up

    has_prediction = ((scores > 0.5).sum(axis=1) == 1) | (
        query is modelling.boosted_multiclass
    )
    expected = np.where(
        has_prediction, np.array(wp.CLASSES)[scores.argmax(axis=1)], None
    )
    assert result["predicted"].tolist() == expected.tolist()


def test_multiclass_boosting_beats_baseline_with_few_iterations(
    spark, medium_dir, shape, guessing, monkeypatch
):
    monkeypatch.setattr(wp, "LONG_BOOSTING", replace(wp.LONG_BOOSTING, n_iterations=30))
    query = modelling.boosted_multiclass
    test_holdout_predictions_beat_guessing(
        spark, medium_dir, shape, guessing, query, True
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_tree_node_counts_match_rows_routed_by_splits(spark, request, tables):
    study = Study.open(spark, request.getfixturevalue(tables))
    nodes = {row.node_no: row for row in study.tree_nodes().collect()}
    encoder = study.problem.encoder
    train_rows = study.training.select("label", encoder.unscaled_vector).collect()
    labels, features = map(np.array, zip(*train_rows))

    node_masks = {1: np.ones(len(labels), bool)}
    for node_no, node in sorted(nodes.items()):
        counts = np.bincount(labels[node_masks[node_no]], minlength=3)
        assert [
            node.n_0,
            node.n_1,
            node.n_2,
        ] == counts.tolist() and node.n_rows == counts.sum() > 0
        assert node.gini == pytest.approx(1 - ((counts / counts.sum()) ** 2).sum())
        if node.feature is not None:
            goes_left = features[:, encoder.names.index(node.feature)] <= node.threshold
            node_masks[2 * node_no] = node_masks[node_no] & goes_left
            node_masks[2 * node_no + 1] = node_masks[node_no] & ~goes_left
    assert set(node_masks) == set(nodes)
    assert max(node.depth for node in nodes.values()) == 5


def test_dry_quantity_ranks_in_top_five_features(spark, medium_dir):
    ranking = sorted(modelling.feature_importance(spark, medium_dir).collect())
    importances = [row.importance for row in ranking]
    assert [row.place for row in ranking] == list(range(1, 51))
    assert (
        importances == sorted(importances, reverse=True)
        and 0.9 < sum(importances) <= 1 + 1e-9
    )
    assert "quantity_group_dry" in [row.feature for row in ranking[:5]]


def test_neural_net_converges(spark, medium_dir, shape):
    history = sorted(modelling.neural_net_history(spark, medium_dir).collect())
    train = shape["train"]
    priors = np.array([train.n_0, train.n_1, train.n_2]) / train.n_rows
    baseline_loss = -(
        priors * np.log(priors) + (1 - priors) * np.log(1 - priors)
    ).mean()
    assert [row[:2] for row in history] == [
        (epoch, train.n_rows) for epoch in range(1, 36)
    ]
    assert history[-1].loss < min(history[0].loss, 0.8 * baseline_loss)


def test_quick_run_trains_on_first_rows_and_scores_full_holdout(
    spark, study, medium_dir, shape
):
    expected_rows = sorted(study.training.select("row_no").collect())[:100]
    assert (
        sorted(replace(study, first_rows=100).training.select("row_no").collect())
        == expected_rows
    )
    assert modelling.quick_run(spark, medium_dir).count() == shape["test"].n_rows


def test_deep_tree_overfits(spark, medium_dir, guessing):
    result = modelling.train_accuracy(spark, medium_dir)
    accuracy = dict(result.select("split", "accuracy").collect())
    assert accuracy["train"] > accuracy["test"] + 0.1 > guessing + 0.2


def test_param_sweep_selects_intermediate_depth(spark, medium_dir, guessing):
    trials = modelling.param_sweep(spark, medium_dir).collect()
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.n_correct == max(trial.n_correct for trial in trials)
    assert 1 < best.max_depth < 25 and best.accuracy > guessing + 0.15


def test_boosting_beats_baseline_at_every_depth(spark, medium_dir, guessing):
    trials = modelling.boosting_sweep(spark, medium_dir).collect()
    assert [trial.max_depth for trial in trials] == [2, 5, 15, 30]
    assert sum(trial.is_best for trial in trials) == 1
    assert all(trial.accuracy > guessing + 0.15 for trial in trials)


def test_grid_search_evaluates_only_best_model_on_test_set(spark, medium_dir, guessing):
    grid = modelling.grid_search(spark, medium_dir).collect()
    (best,) = [row for row in grid if row.test_accuracy is not None]
    assert len(grid) == 6 and [row for row in grid if row.is_best] == [best]
    assert best.validation_accuracy == max(row.validation_accuracy for row in grid)
    assert best.test_accuracy > guessing + 0.15


def test_kfold_holds_out_each_record_once(spark, medium_dir, shape, guessing):
    folds = sorted(modelling.kfold_scores(spark, medium_dir).collect())
    n_rows = shape["train"].n_rows + shape["test"].n_rows
    assert (
        sum(fold.n_test for fold in folds) == n_rows
        and folds[0].n_test == shape["test"].n_rows
    )
    assert all(
        f.n_train + f.n_test == n_rows and f.accuracy > guessing + 0.1 for f in folds
    )


def test_model_families_are_compared_on_same_split(spark, medium_dir, shape, guessing):
    families = (
        modelling.compare_models(spark, medium_dir).orderBy("family_no").collect()
    )
    assert [row.family for row in families] == [
        "tree",
        "forest",
        "knn",
        "neural net",
        "boosting",
    ]
    split_sizes = {(row.n_train, row.n_holdout) for row in families}
    assert split_sizes == {(shape["train"].n_rows, shape["test"].n_rows)}
    assert all(row.accuracy > guessing + 0.15 for row in families)

    best_knn_sql = f"SELECT k, n_correct FROM ({modelling_sql.KNN_SWEEP}) WHERE is_best"
    assert run_sql(medium_dir, best_knn_sql)[1] == [
        (families[2].best_setting, families[2].n_correct)
    ]


@pytest.mark.parametrize(
    "query",
    [modelling.refit_and_score, modelling.saved_model_scoring, streams.stream_scoring],
)
def test_unlabelled_dry_waterpoints_are_predicted_non_functional(
    spark, medium_dir, query
):
    records = read_table(spark, medium_dir, "test_values").toPandas()
    result = query(spark, medium_dir).toPandas().merge(records, validate="1:1")
    assert len(result) == len(records) and result["status_group"].isin(wp.CLASSES).all()
    assert result["status_group"].equals(
        result.get("status_before_save", result["status_group"])
    )
    assert_dry_predicted_non_functional(result)


def test_uploaded_dry_waterpoints_are_submitted_as_non_functional(spark, medium_dir):
    lines = read_table(spark, medium_dir, "upload_test_lines")
    records = csv.select_valid_records(
        csv.parse_lines(lines, wp.RECORD, "id")
    ).toPandas()
    submission = modelling.csv_to_submission(spark, medium_dir).toPandas()
    assert len(submission) == len(records)
    assert_dry_predicted_non_functional(submission.merge(records))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_handle_empty_tables(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert_declared_columns(query, result)
    for row in result.collect():
        assert row.asDict().get("accuracy") is None
