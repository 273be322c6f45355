"""DuckDB reference SQL for the inspection queries."""

from wellcast.plans.shared_sql import (
    COLOR,
    IN_COUNTRY,
    LATITUDE_IN_RANGE,
    LONGITUDE_IN_RANGE,
    WITH_LABELS,
    cells,
    union_all,
)
from wellcast.waterpoints import CATEGORICAL, FEATURES, NUMBER_COLUMNS, RECORD

PROJECT = """
SELECT row_no, id, amount_tsh, gps_height, population, construction_year,
    funder, installer, wpt_name, basin
FROM training_values
"""

FILTER_ROWS = f"{PROJECT} WHERE quantity_group = 'dry' AND {IN_COUNTRY}"

HEAD = "SELECT * FROM training_values ORDER BY row_no LIMIT 5000"

SORT_ROWS = """
SELECT row_number() OVER (ORDER BY wpt_name NULLS LAST, row_no) AS sort_no, row_no, id, wpt_name
FROM training_values
"""

TOP_K = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category DESC)::INT
        AS place,
    category, count(*) AS n_rows
FROM {cells("training_values", CATEGORICAL)}
WHERE category IS NOT NULL
GROUP BY column_name, category
QUALIFY place <= 50
"""

SCHEMA_PROFILE = union_all(
    f"""SELECT '{name}' AS column_name, {index} AS column_no, '{data_type}' AS data_type,
        count(*) AS n_rows, count({name}) AS n_filled
    FROM training_values"""
    for index, (name, data_type) in enumerate(RECORD.items())
)

DESCRIBE = union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS n_filled, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM training_values)"""
    for name in NUMBER_COLUMNS
)

_KEYS = {"id": "id", "location": "longitude, latitude", "record": ", ".join(RECORD)}

DUPLICATE_COUNT = union_all(
    f"""SELECT '{name}' AS key_name, count(*) AS n_rows, count(DISTINCT row({key})) AS n_keys,
        n_rows - n_keys AS n_duplicates
    FROM training_values"""
    for name, key in _KEYS.items()
)

DUPLICATE_ROWS = """
SELECT row_no, id, longitude, latitude,
    min(row_no) OVER (PARTITION BY longitude, latitude) AS first_row_no
FROM training_values
QUALIFY row_no > first_row_no
"""

BBOX_FLAG = f"""
SELECT row_no, id, {LONGITUDE_IN_RANGE} AS lon_in_range, {LATITUDE_IN_RANGE} AS lat_in_range,
    {IN_COUNTRY} AS in_range
FROM training_values
"""

INVALID_COUNT = f"""
SELECT count(*) AS n_rows,
    count(*) FILTER (NOT {LONGITUDE_IN_RANGE}) AS n_invalid_longitudes,
    count(*) FILTER (NOT {LATITUDE_IN_RANGE}) AS n_invalid_latitudes,
    count(*) FILTER (NOT {IN_COUNTRY}) AS n_invalid_coordinates
FROM training_values
"""

REGION_QUALITY_REPORT = f"""
SELECT region_code, count(*) AS n_rows,
    count(*) FILTER (NOT {IN_COUNTRY}) AS n_invalid_coordinates,
    count(*) FILTER (nth_of_id > 1) AS n_duplicate_ids,
    count(*) FILTER (nth_at_location > 1) AS n_duplicate_locations,
    count(*) FILTER (construction_year IS NULL OR construction_year < 1900) AS n_unknown_year,
    count(*) FILTER (construction_year > year(date_recorded)) AS n_negative_lifetime,
    count(*) FILTER (label IS NULL) AS n_unlabelled
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no) AS nth_of_id,
        row_number() OVER (PARTITION BY longitude, latitude ORDER BY row_no) AS nth_at_location
    FROM {WITH_LABELS}
)
GROUP BY region_code
"""

SCORING_CATEGORY_CHECK = f"""
WITH both_tables AS (
    SELECT *, false AS is_test FROM training_values UNION ALL SELECT *, true FROM test_values
)
SELECT column_name, category,
    count(*) FILTER (NOT is_test) AS n_training, count(*) FILTER (is_test) AS n_test,
    CASE WHEN n_test = 0 THEN 'training_only' WHEN n_training = 0 THEN 'test_only' ELSE 'both' END
        AS presence
FROM {cells("both_tables", FEATURES.categories, "is_test")}
WHERE category IS NOT NULL
GROUP BY column_name, category
"""

ATTACH_LABELS = """
SELECT id, v.row_no, l.row_no AS label_row_no, amount_tsh, gps_height, population,
    construction_year, status_group
FROM training_values AS v FULL JOIN training_labels AS l USING (id)
"""

LABEL_ALIGNMENT = """
SELECT row_no, v.id AS value_id, l.id AS label_id, status_group,
    CASE WHEN v.id = l.id THEN 'same' WHEN v.id <> l.id THEN 'different'
        WHEN l.id IS NULL THEN 'no_label' ELSE 'no_values' END AS alignment
FROM training_values AS v FULL JOIN training_labels AS l USING (row_no)
"""

LOOKUP_FIRST = f"SELECT row_no, id, label_row_no, status_group, {COLOR} AS color FROM {WITH_LABELS}"

DROP_INVALID = f"""
SELECT row_no, id, construction_year, status_group
FROM {WITH_LABELS}
WHERE construction_year IS NULL OR construction_year >= 1900
"""
