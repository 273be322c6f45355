"""Queries that build features, targets and splits from records and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from wellcast import waterpoints as wp
from wellcast.functions import dates
from wellcast.functions.labels import one_hot_encode, alias_by_class
from wellcast.jobs import export, training
from wellcast.operators.encoding import Vocabulary, sparse_indicators, vocabulary_table
from wellcast.operators.features import FeatureEncoder
from wellcast.operators.profile import value_counts
from wellcast.operators.reshape import explode_variants
from wellcast.operators.sampling import exact_split
from wellcast.operators.scaling import Ranges
from wellcast.session import materialize, new_scratch_path
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import read_table
from wellcast.study import Study


def visit_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each visit date to Unix epoch nanoseconds for use in models and correlations."""
    date_ns = dates.date_to_epoch(col("date_recorded")).alias("date_ns")
    return _read_records(spark, data_dir).select(
        "row_no", "id", "date_recorded", date_ns
    )


def raw_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each water point's age at its visit, without validating the construction year."""
    age = dates.age_years(col("date_recorded"), col("construction_year")).alias(
        "age_years"
    )
    return _read_records(spark, data_dir).select(
        "row_no", "id", "construction_year", age
    )


def lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute water point ages, imputing implausible ones caused by unknown construction years."""
    columns = [
        wp.LIFETIME.years().alias("lifetime"),
        wp.LIFETIME.is_imputed().alias("imputed"),
    ]
    return _read_records(spark, data_dir).select("row_no", "id", *columns)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled features for every record, as listed by ``features.feature_names``."""
    records = _read_records(spark, data_dir)
    return FeatureEncoder.fit(records, wp.FEATURES).table(records, ["row_no", "id"])


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ordered one-hot vocabulary shared by training and scoring."""
    return training.save_vocabulary(
        _read_records(spark, data_dir), new_scratch_path(spark, "vocabulary")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test records using the vocabulary fitted on the training records."""
    vocabulary = Vocabulary.fit(_read_records(spark, data_dir), wp.FEATURES.categories)
    return read_table(spark, data_dir, "test_values").select(
        "row_no",
        "id",
        vocabulary.indicators().alias("indicators"),
        vocabulary.count_unseen().alias("n_unseen"),
    )


def one_hot_all_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a vocabulary of all text columns, including names, and build sparse one-hot vectors."""
    records = _read_records(spark, data_dir)
    output = VersionedOutput(spark, new_scratch_path(spark, "vocabulary"))
    vocabulary = output.write(vocabulary_table(records, wp.TEXT_COLUMNS))
    return sparse_indicators(records, vocabulary, wp.TEXT_COLUMNS, ["row_no", "id"])


def named_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and scoring features with a named 0/1 column for each category value."""
    tables = {
        n: read_table(spark, data_dir, n) for n in ("training_values", "test_values")
    }
    vocabulary = Vocabulary.fit(tables["training_values"], wp.FEATURES.categories)
    return export.export_features(
        tables, vocabulary, new_scratch_path(spark, "features")
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the test records' numeric features using the training records' ranges."""
    scaled = wp.FEATURES.scaled(
        Ranges.fit(_read_records(spark, data_dir), wp.FEATURES.doubles())
    )
    columns = [expr.alias(name) for name, expr in scaled.items()]
    return read_table(spark, data_dir, "test_values").select("row_no", "id", *columns)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each label as a class index and one-hot class flags."""
    labels = read_table(spark, data_dir, "training_labels").withColumn(
        "label", wp.label_number()
    )
    flags = alias_by_class("flag", one_hot_encode(col("label"), wp.N_CLASSES))
    return labels.select("row_no", "id", "label", *flags)


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded, scaled and split training set together with its feature definitions."""
    return training.write_training_set(
        Study.open(spark, data_dir), new_scratch_path(spark, "prepared")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled records with a fixed seed and an exact test fraction."""
    labelled = materialize(_read_labelled_ids(spark, data_dir))
    return exact_split(labelled, wp.TEST_SHARE, "row_no", wp.SEED)


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by water point into train, validation and test sets that are stable as data grows."""
    return _read_labelled_ids(spark, data_dir).withColumn("split", wp.tuning_split())


def split_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, class balance and feature count of the train and holdout splits."""
    study = Study.open(spark, data_dir)
    counts = study.labelled.groupBy(wp.holdout_split().alias("side"), "label").count()

    def build_split_summary(split: str) -> dict:
        in_split = col("side") == split
        class_conditions = {
            f"n_{i}": in_split & (col("label") == i) for i in range(wp.N_CLASSES)
        }
        count_exprs = {
            name: zeroifnull(F.sum(when(condition, col("count"))))
            for name, condition in {"n_rows": in_split, **class_conditions}.items()
        }
        return {"split": lit(split), **count_exprs}

    category_counts = value_counts(study.records, wp.FEATURES.categories)
    n_features = category_counts.agg(
        count("*") + len(wp.FEATURES.numeric_names)
    ).scalar()
    summary = counts.select(
        explode_variants(map(build_split_summary, ["train", "test"]))
    )
    return summary.withColumn("n_features", n_features)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_values")


def _read_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = Study.open(spark, data_dir).labelled
    return labelled.select("row_no", "id", wp.label_name().alias("status_group"))
