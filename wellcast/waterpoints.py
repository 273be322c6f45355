"""Schemas, business rules and model configuration for the water point dataset.

The functions, operators and models are dataset-agnostic and receive these as arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wellcast.functions.dates import Age
from wellcast.functions.geo import Box
from wellcast.functions.hashing import assign_split
from wellcast.functions.labels import class_name, class_index
from wellcast.functions.text import add_prefix
from wellcast.functions.values import map_values
from wellcast.models.base import Learner
from wellcast.models.boosting import Boosting
from wellcast.models.deep_single_tree import DeepTree
from wellcast.models.neighbours import NearestNeighbours
from wellcast.models.network import NeuralNet
from wellcast.models.trees import DecisionTree, RandomForest
from wellcast.operators.features import FeatureSpec
from wellcast.operators.joins import get_first_per_key, join_first_match

# Record schema: one row per water point visit.
RECORD = {
    "id": "bigint",
    "date_recorded": "date",
    "amount_tsh": "double",
    "gps_height": "bigint",
    "longitude": "double",
    "latitude": "double",
    "region_code": "bigint",
    "district_code": "bigint",
    "population": "bigint",
    "construction_year": "bigint",
    "num_private": "bigint",
    "funder": "string",
    "installer": "string",
    "wpt_name": "string",
    "basin": "string",
    "scheme_name": "string",
    "source": "string",
    "source_class": "string",
    "management_group": "string",
    "payment_type": "string",
    "extraction_type_group": "string",
    "waterpoint_type_group": "string",
    "quality_group": "string",
    "quantity_group": "string",
}
LABEL = {"id": "bigint", "status_group": "string"}

# Stored table schemas. ``row_no`` is a unique row number; "first" means the lowest ``row_no``.
STORED_RECORD = {"row_no": "bigint", **RECORD}
STORED_LABEL = {"row_no": "bigint", **LABEL}
REPORT = {
    "report_id": "bigint",
    **LABEL,
    "reported_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
RUN_SCORE = {
    "row_no": "bigint",
    "run_id": "bigint",
    "id": "bigint",
    "score_0": "double",
    "score_1": "double",
    "score_2": "double",
}

# Water point statuses, ordered by class index.
CLASSES = ("functional", "functional needs repair", "non functional")
N_CLASSES = len(CLASSES)
WORKING, NEEDS_REPAIR, BROKEN = range(N_CLASSES)

# Map marker colours by status, with a default for all other values.
COLORS = {"functional": "green", "non functional": "red"}
OTHER_COLOR = "yellow"

# Tanzania's bounding box, padded by 0.1 degrees.
COUNTRY = Box(west=29.067, east=40.35, south=-11.85, north=-0.883)
LOCATION = ("longitude", "latitude")

EARLIEST_CONSTRUCTION_YEAR = 1900
LIFETIME = Age(
    "lifetime", "date_recorded", "construction_year", limit=1000, stand_in=30
)

NUMBER_COLUMNS = tuple(
    name for name, dtype in RECORD.items() if dtype in ("bigint", "double")
)
TEXT_COLUMNS = tuple(name for name, dtype in RECORD.items() if dtype == "string")

# Main columns for exploratory analysis.
NUMERICAL = ("amount_tsh", "gps_height", "population", "construction_year")
CATEGORICAL = ("funder", "installer", "wpt_name", "basin")

# Model input features.
FEATURES = FeatureSpec(
    dates={"date_ns": "date_recorded"},
    numbers=(
        "amount_tsh",
        "gps_height",
        "longitude",
        "latitude",
        "region_code",
        "district_code",
        "population",
        "construction_year",
    ),
    ages=(LIFETIME,),
    categories=(
        "source",
        "source_class",
        "management_group",
        "payment_type",
        "extraction_type_group",
        "waterpoint_type_group",
        "quality_group",
        "quantity_group",
    ),
)

# Sample and split sizes.
SEED = 1
TEST_SHARE = 0.2
N_FOLDS = 5
MAP_POINTS = 200
QUICK_RUN_ROWS = 5000
TOP_PLACES = 50

# Model configurations and hyperparameter grids.
TREE = DecisionTree(max_depth=5, max_fit_rows=None)
FOREST = RandomForest(n_trees=100, max_depth=20, seed=27)
NEIGHBOURS = NearestNeighbours(k=5)
NETWORK = NeuralNet(hidden=(20, 10, 5), n_epochs=35)
DEEP_BOOSTING = Boosting(
    max_depth=30, n_iterations=10, one_vs_rest=True, min_leaf_rows=20, column_share=0.5
)
LONG_BOOSTING = Boosting(
    max_depth=5, n_iterations=1000, learning_rate=0.02, max_fit_rows=None
)
TREE_DEPTHS = (1, 5, 10, 15, 20, 25)
NEIGHBOUR_COUNTS = (1, 2, 3, 5, 10, 15, 20, 30)
BOOSTING_DEPTHS = (2, 5, 15, 30)
GRID_DEPTHS = (5, 10, 20)
GRID_LEAF_SIZES = (1, 20)

# Scoring services use a smaller forest because they ship the model to tasks on every micro-batch.
SERVING_FOREST = RandomForest(n_trees=24, max_depth=10, max_fit_rows=None, seed=27)


def build_learner(family: str, setting: int | None) -> Learner:
    """Return the learner for a trial's model family and hyperparameter setting."""
    presets = {"forest": FOREST, "neural net": NETWORK, "boosting": DEEP_BOOSTING}
    return presets.get(family) or {"tree": DeepTree, "knn": NearestNeighbours}[family](
        setting
    )


def in_country() -> Column:
    return COUNTRY.contains(col("longitude"), col("latitude"))


def label_number() -> Column:
    """Return the class index of ``status_group``, or null if no class name matches exactly."""
    return class_index(col("status_group"), CLASSES)


def label_name() -> Column:
    return class_name(col("label"), CLASSES)


def status_color(status: Column) -> Column:
    return map_values(status, COLORS, OTHER_COLOR)


def hover_text() -> Column:
    return add_prefix("source ", col("source"))


def holdout_split() -> Column:
    """Assign ``test`` or ``train`` by ``id`` so that no water point leaks across splits."""
    return assign_split(col("id"), {"test": TEST_SHARE}, "train", SEED)


def tuning_split() -> Column:
    """Split like :func:`holdout_split`, moving a test-sized ``validation`` set out of ``train``."""
    return assign_split(
        col("id"), {"test": TEST_SHARE, "validation": TEST_SHARE}, "train", SEED
    )


def is_valid_report() -> Column:
    """Check that a field report has an event time and a status exactly matching a class name."""
    return col("reported_at").isNotNull() & col("status_group").isin(*CLASSES)


def get_first_labels(labels: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Return each ID's first label: ``label_row_no``, ``status_group`` and class index ``label``.

    The first label is kept even if it is not a valid class name and a later one is.
    """
    return get_first_per_key(
        _add_row_number_and_label(labels, order_by), ["id"], "label_row_no"
    )


def with_labels(
    rows: DataFrame, labels: DataFrame, order_by: str = "row_no"
) -> DataFrame:
    """Left-join the :func:`get_first_labels` columns onto ``rows``; unmatched IDs get nulls."""
    return join_first_match(
        rows, _add_row_number_and_label(labels, order_by), "id", "label_row_no"
    )


def _add_row_number_and_label(labels: DataFrame, order_by: str) -> DataFrame:
    label_row_no = col(order_by).alias("label_row_no")
    return labels.select(
        "id", label_row_no, "status_group", label_number().alias("label")
    )
