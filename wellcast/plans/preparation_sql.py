"""DuckDB reference SQL for the preparation queries."""

from wellcast.plans.shared_sql import (
    AGE,
    CLASS_COUNTS,
    DIGEST,
    LABEL,
    LABELLED,
    LIFETIME,
    NANOSECONDS,
    SPLIT,
    cells,
    scaled_numbers,
    union_all,
    vocabulary,
)
from wellcast.waterpoints import FEATURES, TEXT_COLUMNS

_VOCABULARY = vocabulary(FEATURES.categories)


def _build_one_hot_sql(table: str) -> str:
    """Build SQL adding row categories (``own``), the vocabulary (``known``) and ``indicators``."""
    row_categories = ", ".join(f"'{name}=' || {name}" for name in FEATURES.categories)
    known_categories = (
        "coalesce(list(column_name || '=' || category ORDER BY indicator_no), [])"
    )
    return f"""(
        SELECT *, [list_contains(own, entry)::INT FOR entry IN known] AS indicators
        FROM (SELECT *, [{row_categories}] AS own, (SELECT {known_categories} FROM {_VOCABULARY}) AS known FROM {table})
    )"""


VISIT_EPOCHS = f"""
SELECT row_no, id, date_recorded, TRY_CAST({NANOSECONDS} AS BIGINT) AS date_ns FROM training_values
"""

RAW_AGES = f"""
SELECT row_no, id, construction_year, TRY_CAST({AGE} AS BIGINT) AS age_years FROM training_values
"""

LIFETIMES = f"""
SELECT row_no, id, {LIFETIME} AS lifetime, coalesce({AGE} > 1000, false) AS imputed
FROM training_values
"""

FEATURE_TABLE = f"""
SELECT row_no, id, TRY_CAST({NANOSECONDS} AS BIGINT) AS date_ns, {", ".join(FEATURES.numbers)},
    {LIFETIME} AS lifetime, indicators
FROM {_build_one_hot_sql("training_values")}
"""

CATEGORY_VOCABULARY = f"SELECT * FROM {_VOCABULARY}"

ONE_HOT = f"""
SELECT row_no, id, indicators,
    len([entry FOR entry IN own IF NOT list_contains(known, entry)])::INT AS n_unseen
FROM {_build_one_hot_sql("test_values")}
"""

ONE_HOT_ALL_TEXT = f"""
WITH known AS {vocabulary(TEXT_COLUMNS)}
SELECT row_no, id, (SELECT count(*) FROM known) AS width,
    coalesce(list(indicator_no ORDER BY indicator_no) FILTER (indicator_no >= 0), []) AS active
FROM {cells("training_values", TEXT_COLUMNS, "row_no, id")}
LEFT JOIN known USING (column_name, category)
GROUP BY row_no, id
"""

MINMAX_SCALE = f"SELECT row_no, id, {scaled_numbers()} FROM test_values"

ENCODE_LABEL = f"""
SELECT row_no, id, {LABEL} AS label, coalesce(label = 0, false)::INT AS flag_0,
    coalesce(label = 1, false)::INT AS flag_1, coalesce(label = 2, false)::INT AS flag_2
FROM training_labels
"""

PREPARE_TRAINING_SET = f"""
SELECT row_no, id, {SPLIT} AS split, label, {scaled_numbers()}, indicators
FROM {_build_one_hot_sql(LABELLED)}
"""

THREE_WAY_SPLIT = f"""
SELECT row_no, id, status_group,
    CASE WHEN {DIGEST} < '3333' THEN 'test' WHEN {DIGEST} < '6666' THEN 'validation'
        ELSE 'train' END AS split
FROM {LABELLED}
"""

SPLIT_SHAPE = union_all(
    f"""SELECT '{split}' AS split, count(*) AS n_rows, {CLASS_COUNTS},
        (SELECT 10 + count(*) FROM {_VOCABULARY}) AS n_features
    FROM {LABELLED} WHERE {SPLIT} = '{split}'""" for split in ("train", "test")
)
