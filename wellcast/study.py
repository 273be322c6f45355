"""Exploratory analysis, model training and model comparison for a labelled dataset."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellcast import waterpoints as wp
from wellcast.models import explain, tuning
from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.operators import correlation, distributions, ordering, profile, quality
from wellcast.operators.encoding import Vocabulary
from wellcast.operators.features import FeatureEncoder
from wellcast.operators.sampling import sample_n
from wellcast.session import (
    run_concurrently,
    materialize,
    ensure_min_partitions,
    locked_cached_property,
    create_small_dataframe,
)
from wellcast.sources.tables import read_table


def profile_columns(records: DataFrame) -> DataFrame:
    """Return the position, data type and populated value count of each record column."""
    return profile.profile_schema(records.select(*wp.RECORD))


def count_record_duplicates(records: DataFrame) -> DataFrame:
    """Count duplicates by ID, by location and by full record."""
    keys = {"id": ["id"], "location": wp.LOCATION, "record": list(wp.RECORD)}
    return quality.duplicate_count(records, keys)


def flag_valid_coordinates(records: DataFrame) -> DataFrame:
    """Flag whether longitude, latitude and both fall within the country's bounding box."""
    return records.select(
        "row_no",
        "id",
        wp.COUNTRY.spans_longitude(col("longitude")).alias("lon_in_range"),
        wp.COUNTRY.spans_latitude(col("latitude")).alias("lat_in_range"),
        wp.in_country().alias("in_range"),
    )


def find_duplicate_locations(records: DataFrame) -> DataFrame:
    """Return records whose coordinates duplicate those of an earlier record."""
    locations_df = records.select("row_no", "id", *wp.LOCATION)
    return quality.duplicate_rows(locations_df, wp.LOCATION, "row_no")


@dataclass
class Study:
    """An analysis of stored records, each with a unique ``row_no``, and their labels.

    Shared intermediates are computed lazily and cached: the record-label join, the feature
    definitions and the random forest. Only models need the join materialized; ``store_join``
    makes other outputs use the materialized copy too, which pays off if there are several.

    With ``validating``, models are evaluated on a validation set, and the test set is excluded from
    both training and evaluation. ``first_rows`` limits the training rows for quick runs.
    """

    records: DataFrame
    labels: DataFrame
    label_order: str = "row_no"
    store_join: bool = False
    validating: bool = False
    first_rows: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Study:
        records = read_table(spark, data_dir, "training_values")
        return cls(records, read_table(spark, data_dir, "training_labels"))

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    @locked_cached_property
    def with_labels(self) -> DataFrame:
        """All records, left-joined to the first label for each ID."""
        return wp.with_labels(self.records, self.labels, self.label_order)

    @property
    def labelled(self) -> DataFrame:
        """Records whose first label exactly matches a class name."""
        return self.with_labels.filter(col("label").isNotNull())

    @locked_cached_property
    def examples(self) -> DataFrame:
        """Labelled model inputs, materialized because training reads them repeatedly."""
        inputs_df = ensure_min_partitions(
            self.records.select("row_no", "id", *wp.FEATURES.inputs)
        )
        return materialize(
            replace(self, records=inputs_df).labelled.select(
                *inputs_df.columns, "label"
            )
        )

    @property
    def labelled_inputs(self) -> DataFrame:
        """Labelled records containing at least the model input columns."""
        return self.examples if self.store_join else self.labelled

    @locked_cached_property
    def training(self) -> DataFrame:
        split = wp.tuning_split() if self.validating else wp.holdout_split()
        return self._shortened(self.examples.filter(split == "train"))

    @property
    def holdout(self) -> DataFrame:
        eval_split = "validation" if self.validating else "test"
        return self.examples.filter(wp.tuning_split() == eval_split)

    @locked_cached_property
    def problem(self) -> ClassificationProblem:
        """The classification problem, with its encoder fitted on all records without labels."""
        return ClassificationProblem(
            FeatureEncoder.fit(self.records, wp.FEATURES), wp.CLASSES, "row_no"
        )

    @locked_cached_property
    def forest(self) -> Model:
        return self.fit(wp.FOREST)

    def fit(self, learner: Learner) -> Model:
        """Fit a model on the training set, excluding the holdout."""
        return learner.fit(self.training, self.problem)

    def refit(self, learner: Learner) -> Model:
        """Fit a model on the labelled records from all splits, for scoring new data."""
        return learner.fit(self._shortened(self.examples), self.problem)

    def predict_holdout(
        self, learner: Learner, always_decide: bool = False
    ) -> DataFrame:
        """Return the ``actual`` class, scores and ``predicted`` class for each holdout record.

        Predicts the only class scoring above 0.5, otherwise null; ``always_decide`` uses argmax.
        """
        model = self.fit(learner)
        return model.score(self.holdout).select(
            "row_no",
            "id",
            wp.label_name().alias("actual"),
            *[f"score_{class_idx}" for class_idx in range(wp.N_CLASSES)],
            (model.best_class() if always_decide else model.sure_class()).alias(
                "predicted"
            ),
        )

    def pair_density(self) -> DataFrame:
        """Compute a per-class 2D histogram for each pair of numerical columns."""
        projected_df = materialize(self._named.select(*wp.NUMERICAL, "status_group"))
        return distributions.pair_density(projected_df, wp.NUMERICAL, "status_group")

    def class_density(self) -> DataFrame:
        """Estimate the smoothed per-class density of each numerical column."""
        return distributions.class_density(self._named, wp.NUMERICAL, "status_group")

    def map_points(self, n: int = wp.MAP_POINTS) -> DataFrame:
        """Sample ``n`` records with their coordinates, status colour and hover text."""
        points_df = self.records.select(
            "row_no", "id", "latitude", "longitude", "source"
        )
        sample_df = materialize(sample_n(points_df, n, "row_no", wp.SEED))
        # The limit drops no rows; it tells Spark that the IDs are small enough to broadcast.
        sample_labels_df = self.labels.join(
            sample_df.select("id").limit(n), "id", "left_semi"
        )
        return wp.with_labels(sample_df, sample_labels_df, self.label_order).select(
            "row_no",
            "id",
            "latitude",
            "longitude",
            wp.status_color(wp.label_name()).alias("color"),
            wp.hover_text().alias("hover_text"),
        )

    def corr_matrix(self) -> DataFrame:
        """Compute the correlation matrix of all features and the three class indicators."""
        categories = Vocabulary.fit(self.records, wp.FEATURES.categories).values
        vocabulary = Vocabulary({**categories, "status_group": list(wp.CLASSES)})
        return correlation.corr_matrix(self._named, wp.FEATURES.doubles(), vocabulary)

    def tree_nodes(self) -> DataFrame:
        """Fit a shallow, interpretable decision tree and return its nodes."""
        return explain.tree_nodes(self.spark, self.fit(wp.TREE))

    def feature_importance(self) -> DataFrame:
        """Return the random forest's top features by importance."""
        return explain.feature_importance(self.spark, self.forest, wp.TOP_PLACES)

    @locked_cached_property
    def trials(self) -> dict[str, list[tuning.Trial]]:
        """Hyperparameter trials for each model family, all evaluated on the same holdout."""
        train_df = self.training
        holdout_df = self.holdout
        problem = self.problem
        sweep_args = (train_df, holdout_df, problem)
        boosting = wp.DEEP_BOOSTING
        sweeps = {
            "tree": lambda: tuning.sweep_depths(wp.TREE_DEPTHS, *sweep_args),
            "forest": lambda: [
                tuning.judge(self.forest, holdout_df, wp.FOREST.max_depth)
            ],
            "knn": lambda: tuning.sweep_neighbours(wp.NEIGHBOUR_COUNTS, *sweep_args),
            "neural net": lambda: tuning.sweep_learners(
                {None: wp.NETWORK}, *sweep_args
            ),
            "boosting": lambda: tuning.sweep_learners(
                {boosting.max_depth: boosting}, *sweep_args
            ),
        }
        return dict(zip(sweeps, run_concurrently(self.spark, sweeps.values())))

    def model_trials(self) -> DataFrame:
        """Return one row per family and ``setting``; ``is_best`` flags each family's best trial."""
        n_train, rows = self.training.count(), []
        for family_no, (family, trials) in enumerate(self.trials.items(), 1):
            best_trial = tuning.select_best_trial(trials)
            for trial in trials:
                metrics = (
                    trial.n_rows,
                    trial.n_correct,
                    trial.accuracy,
                    trial is best_trial,
                )
                rows.append((family, family_no, trial.setting, n_train, *metrics))
        return create_small_dataframe(
            self.spark,
            rows,
            "family string, family_no int, setting int, n_train bigint, n_holdout bigint, "
            "n_correct bigint, accuracy double, is_best boolean",
        )

    def compare_models(self) -> DataFrame:
        """Return the ``best_setting`` and its accuracy for each model family."""
        best_trials_df = self.model_trials().filter("is_best").drop("is_best")
        return best_trials_df.withColumnRenamed("setting", "best_setting")

    def _shortened(self, rows: DataFrame) -> DataFrame:
        if self.first_rows is None:
            return rows
        return materialize(ordering.first_rows(rows, self.first_rows, col("row_no")))

    @property
    def _named(self) -> DataFrame:
        # Derive the class name from its index to avoid aggregating and shuffling label strings.
        return self.labelled_inputs.withColumn("status_group", wp.label_name())
