"""Exploratory analysis of water point status: data for plots, maps and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, when

from wellcast import waterpoints as wp
from wellcast.functions.geo import grid_cell
from wellcast.functions.text import capitalize
from wellcast.operators import correlation, cuts, distributions
from wellcast.operators.reshape import stack
from wellcast.session import run_concurrently
from wellcast.sources.tables import read_table
from wellcast.study import Study

CELLS_PER_DEGREE = 10


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, invalid coordinate count and mean age per status.

    Records whose label does not exactly match a known status form the null group.
    """
    return (
        Study.open(spark, data_dir)
        .with_labels.groupBy(wp.label_name().alias("status_group"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~wp.in_country()).alias("n_invalid_coordinates"),
            avg(wp.LIFETIME.years()).alias("mean_lifetime"),
        )
    )


def status_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution for each value of every categorical column."""
    labelled = Study.open(spark, data_dir).labelled
    columns = [*wp.CATEGORICAL, *wp.FEATURES.categories]
    class_balance = distributions.compute_class_balance_by_category(
        labelled, columns, "label", wp.N_CLASSES
    )
    return _with_failure_share(class_balance)


def status_by_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution by age, separating observed from imputed ages."""
    labelled = Study.open(spark, data_dir).labelled
    age_cols = [
        wp.LIFETIME.years().alias("lifetime"),
        wp.LIFETIME.is_imputed().alias("imputed"),
    ]
    return _with_failure_share(
        distributions.compute_class_balance(labelled, age_cols, "label", wp.N_CLASSES)
    )


def days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each functional record's ``date_recorded`` to the latest overall.

    This leaks the label, so it must never be used as a feature.
    """
    study = Study.open(spark, data_dir)
    as_of = study.records.agg(F.max("date_recorded")).scalar()
    days = when(col("label") == wp.WORKING, datediff("as_of", "date_recorded"))
    as_of_df = study.with_labels.withColumn("as_of", as_of)
    return as_of_df.select("row_no", "id", "as_of", days.alias("days_since_functional"))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of numeric columns, per status."""
    return Study.open(spark, data_dir).pair_density()


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric column, per status."""
    return Study.open(spark, data_dir).class_density()


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all features and class indicators."""
    return Study.open(spark, data_dir).corr_matrix()


def wide_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category of every string column with each status."""
    labelled = Study.open(spark, data_dir).labelled
    return correlation.category_correlations(
        labelled, wp.TEXT_COLUMNS, "label", wp.N_CLASSES
    )


def best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best Gini split, to show how well it separates the classes on its own."""
    examples = Study.open(spark, data_dir).examples
    target = ("label", wp.N_CLASSES)
    searches = [
        lambda: cuts.find_best_numeric_splits(examples, wp.FEATURES.doubles(), *target),
        lambda: cuts.find_indicator_splits(examples, wp.FEATURES.categories, *target),
    ]
    return stack(run_concurrently(spark, searches))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of water points for a map, with their colour and hover text."""
    return Study.open(spark, data_dir).map_points()


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the water points in the country by map grid cell and status colour."""
    study = Study.open(spark, data_dir)
    color = wp.status_color(wp.label_name())
    return (
        wp.with_labels(study.records.filter(wp.in_country()), study.labels)
        .groupBy(
            grid_cell(col("longitude"), CELLS_PER_DEGREE).alias("cell_x"),
            grid_cell(col("latitude"), CELLS_PER_DEGREE).alias("cell_y"),
        )
        .agg(
            *[
                count_if(color == name).alias(f"n_{name}")
                for name in ("green", "yellow", "red")
            ],
            count("*").alias("n_rows"),
        )
    )


def label_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its map colour."""
    color = wp.status_color(col("status_group")).alias("color")
    return read_table(spark, data_dir, "training_labels").select(
        *wp.STORED_LABEL, color
    )


def map_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's map title (water point name) and hover text (water source)."""
    title = capitalize(col("wpt_name")).alias("title")
    records = read_table(spark, data_dir, "training_values")
    return records.select("row_no", "id", title, wp.hover_text().alias("hover_text"))


def _with_failure_share(class_balance: DataFrame) -> DataFrame:
    return class_balance.withColumn(
        "failure_share", col(f"n_{wp.BROKEN}") / col("n_rows")
    )
