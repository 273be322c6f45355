"""Contract tests for all learners, and checks of numerical kernels against their definitions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.support import collect_sorted_rows
from wellcast import waterpoints as wp
from wellcast.models import mllib, network, shards, tuning
from wellcast.models.base import ClassificationProblem
from wellcast.models.boosting import Boosting
from wellcast.models.explain import load_root_node
from wellcast.models.neighbours import NearestNeighbours
from wellcast.models.network import Layers, NeuralNet
from wellcast.models.store import load_model, save_model
from wellcast.models.trees import DecisionTree, RandomForest
from wellcast.operators.features import FeatureEncoder, FeatureSpec
from wellcast.sources.tables import SchemaError, read_table
from wellcast.study import Study

SCORES = ["score_0", "score_1", "score_2"]
LEARNERS = {
    "tree": DecisionTree(max_depth=4),
    "forest": RandomForest(n_trees=3, max_depth=4),
    "network": NeuralNet(n_epochs=2),
    "competing boosting": Boosting(n_iterations=7),
    "logistic boosting": Boosting(max_depth=30, n_iterations=3, one_vs_rest=True),
    "neighbours": NearestNeighbours(k=3),
}


def make_noisy_rows(spark, n_rows):
    """Generate synthetic rows whose label depends on two of five features, with 5% label noise."""
    features = {name: pmod(xxhash64("id", lit(name)), 1000) for name in "abcde"}
    label = (col("a") > col("b")) != (pmod(F.hash("id"), 20) == 0)
    df = (
        spark.range(n_rows).withColumns(features).withColumn("label", label.cast("int"))
    )
    return df, ClassificationProblem(
        FeatureEncoder.fit(df, FeatureSpec(list(features))), ["no", "yes"], "id"
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return Study.open(spark, awkward_dir)


@pytest.mark.parametrize("learner", LEARNERS.values(), ids=list(LEARNERS))
def test_scores_are_deterministic_for_same_training_data(
    spark, awkward, awkward_dir, tmp_path, learner
):
    """Scores are identical after repartitioning the data and saving and reloading the model."""
    test_df = read_table(spark, awkward_dir, "test_values")
    test_df = test_df.union(test_df.withColumn("row_no", col("row_no") + 10**7))
    scored_pdf = awkward.refit(learner).score(test_df).toPandas()
    assert len(scored_pdf) == test_df.count()
    assert scored_pdf[SCORES].stack(future_stack=True).between(0, 1).all()
    scores_by_features = scored_pdf.groupby(wp.FEATURES.inputs, dropna=False)[SCORES]
    assert (scores_by_features.nunique() == 1).all(axis=None)

    save_model(
        spark,
        learner.fit(awkward.examples.repartition(3), awkward.problem),
        str(tmp_path),
    )
    rescored_df = (
        load_model(spark, str(tmp_path))
        .score(test_df.repartition(5))
        .select("row_no", *SCORES)
    )
    assert set(collect_sorted_rows(rescored_df)) == set(
        scored_pdf[rescored_df.columns].itertuples(index=False, name=None)
    )


@pytest.mark.parametrize("name", ["tree", "forest", "network", "logistic boosting"])
def test_single_training_row_produces_scores_for_all_classes(study, name):
    row_no = study.examples.filter("label = 0").first().row_no
    model = LEARNERS[name].fit(
        study.examples.filter(f"row_no = {row_no}"), study.problem
    )
    assert (
        model.score(study.holdout).dropna(subset=SCORES).count()
        == study.holdout.count()
    )


@pytest.mark.parametrize("learner", LEARNERS.values(), ids=list(LEARNERS))
def test_holdout_labels_never_affect_scores(study, learner):
    is_functional = col("status_group") == "functional"
    status = col("status_group")
    wrong_status = when(is_functional, "non functional").when(
        status.isin(*wp.CLASSES), "functional"
    )
    flipped_status = when(wp.holdout_split() == "test", wrong_status).otherwise(status)
    flipped_study = Study(
        study.records, study.labels.withColumn("status_group", flipped_status)
    )
    before, after = (
        collect_sorted_rows(s.predict_holdout(learner)) for s in (study, flipped_study)
    )
    assert all(
        a[2] != b[2] and a[3:] == b[3:] for a, b in zip(before, after, strict=True)
    )


def test_network_training_is_unaffected_by_cache_eviction(spark, study, monkeypatch):
    def clear_cache_and_sum(*args):
        spark.catalog.clearCache()
        return shards.sum_over_shards(*args)

    expected = study.refit(LEARNERS["network"]).layers
    monkeypatch.setattr(network, "sum_over_shards", clear_cache_and_sum)
    assert np.array_equal(
        study.refit(LEARNERS["network"]).layers.weights, expected.weights
    )


def test_network_loss_is_stable_across_row_and_shard_counts(spark, monkeypatch):
    def compute_final_loss(n_blocks, n_shards):
        monkeypatch.setattr(network, "count_shards", lambda *_: n_shards)
        return (
            NeuralNet(n_epochs=4)
            .fit(*make_noisy_rows(spark, 4096 * n_blocks))
            .history[-1]
            .loss
        )

    expected = compute_final_loss(32, 2)
    assert expected < 0.5
    assert compute_final_loss(32, 32) == pytest.approx(expected, rel=1e-6)
    assert compute_final_loss(2, 2) == pytest.approx(expected, rel=0.06)


def test_large_tree_leaf_size_is_limited_only_by_min_leaf_rows(spark):
    df, problem = make_noisy_rows(spark, 210_000)
    for min_leaf_rows in (1, 20):
        root = load_root_node(spark, DecisionTree(12, min_leaf_rows).fit(df, problem))
        assert sum(root.counts) == 210_000
        assert min(sum(leaf.counts) for leaf in root.leaves()) == min_leaf_rows


def test_max_fit_rows_limits_training_but_not_scoring(spark):
    df, problem = make_noisy_rows(spark, 5000)
    model = DecisionTree(max_fit_rows=777).fit(df, problem)
    assert sum(load_root_node(spark, model).counts) == 777
    assert tuning.judge(model, df).n_rows == 5000


def test_empty_training_set_produces_uniform_scores(spark, study, tmp_path):
    save_model(
        spark, wp.FOREST.fit(study.examples.limit(0), study.problem), str(tmp_path)
    )
    scored_df = load_model(spark, str(tmp_path)).score(study.holdout)
    assert collect_sorted_rows(scored_df.select(*SCORES).distinct()) == [(1 / 3,) * 3]


def test_scoring_rejects_missing_feature_column(study):
    with pytest.raises(SchemaError, match="population"):
        study.fit(DecisionTree(max_depth=1)).score(study.records.drop("population"))


def test_single_tree_depth_sweep_matches_separate_fits(study):
    sweep_args = (study.training, study.holdout, study.problem)
    depths = [1, 2, 3, 5, 8, 12]
    expected = tuning.sweep_learners(
        {depth: DecisionTree(depth) for depth in depths}, *sweep_args
    )
    assert tuning.sweep_depths(depths, *sweep_args) == expected


def test_select_best_trial_prefers_earliest_on_tie():
    trials = [tuning.Trial(1, 9, 4), tuning.Trial(2, 9, 7), tuning.Trial(3, 9, 7)]
    assert tuning.select_best_trial(trials).setting == 2
    assert tuning.Trial(1, 0, 0).accuracy is None


def test_tree_aggregation_sums_each_shard_once(spark, monkeypatch):
    def compute_shard_stats(shard_no, rows):
        return [
            np.array([len(rows), rows["id"].to_numpy().sum()]),
            np.eye(11)[shard_no],
        ]

    monkeypatch.setattr(shards, "FAN_IN", 3)
    sharded_df = shards.repartition_into_shards(spark.range(1000), "id", 11)
    totals, visit_counts = shards.sum_over_shards(sharded_df, 11, compute_shard_stats)
    assert totals.tolist() == [1000, 499_500] and visit_counts.tolist() == [1] * 11


def test_shard_size_is_bounded_for_any_row_count():
    assert shards.count_shards(1, 1000) == 2
    assert 10**12 / shards.count_shards(10**12, 1000) <= shards.MAX_SHARD_ROWS


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((6, 5))
    targets = np.eye(3)[rng.integers(0, 3, 6)]
    layers = Layers.random([5, 4, 4, 3], seed=1)
    layers.weights[:] += rng.normal(0, 0.1, len(layers.weights))

    def compute_loss(delta):
        logits = replace(layers, weights=layers.weights + delta).forward(features)[-1]
        return (np.logaddexp(0, logits) - targets * logits).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(layers.weights)) * 1e-6
    ]
    assert layers.gradient(features, targets) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_boosted_trees_grow_up_to_max_depth(spark):
    df, problem = make_noisy_rows(spark, 30_000)
    learners = [
        replace(wp.DEEP_BOOSTING, max_depth=d, n_iterations=1)
        for d in wp.BOOSTING_DEPTHS
    ]
    trees = [learner.fit(df, problem).per_class[0].trees[0] for learner in learners]
    n_leaves = [(tree.numNodes + 1) // 2 for tree in trees]
    assert [tree.depth for tree in trees[:3]] == [2, 5, 15] and 15 < trees[
        3
    ].depth <= 30
    assert n_leaves == sorted(set(n_leaves)) and n_leaves[-1] > 256


def test_boosting_matches_sequential_fit_on_all_rows(study):
    """Each leaf value is the mean gradient of all rows in that leaf, given all previous trees."""
    model = study.refit(replace(wp.LONG_BOOSTING, n_iterations=12))
    scored_df = model.score(study.examples).orderBy("row_no")
    features_df = scored_df.select(
        "*", mllib.features(study.problem.encoder.scaled_vector, study.problem)
    )
    probabilities = []
    for class_no, trees in enumerate(model.per_class):
        leaf_rows = (
            mllib.apply_model(trees, features_df, leafCol="leaves")
            .select("label", "leaves")
            .collect()
        )
        signs = np.array([1.0 if row.label == class_no else -1.0 for row in leaf_rows])
        margins, targets = np.zeros(len(signs)), signs
        for iteration, leaves in enumerate(
            np.array([row.leaves for row in leaf_rows], int).T
        ):
            means = np.bincount(leaves, targets) / np.bincount(leaves)
            margins += (wp.LONG_BOOSTING.learning_rate if iteration else 1) * means[
                leaves
            ]
            targets = 4 * signs / (1 + np.exp(2 * signs * margins))
        probabilities.append(1 / (1 + np.exp(-2 * margins)))
    expected = np.transpose(probabilities / np.sum(probabilities, axis=0))
    assert np.array(scored_df.select(*SCORES).collect()) == pytest.approx(expected)
