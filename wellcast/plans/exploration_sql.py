"""DuckDB SQL equivalents of the exploration queries."""

from wellcast.plans.shared_sql import (
    AGE,
    CLASS_COUNTS,
    CLASSES,
    COLOR,
    IN_COUNTRY,
    LABELLED,
    LIFETIME,
    NUMERIC_FEATURES,
    WITH_LABELS,
    cells,
    union_all,
    vocabulary,
)
from wellcast.waterpoints import CATEGORICAL, FEATURES, NUMERICAL, TEXT_COLUMNS

_CLASS_BALANCE = f"count(*) AS n_rows, {CLASS_COUNTS}, n_2 / n_rows AS failure_share"

_NUMBERS = f"""(
    SELECT row_no, status_group, column_no, column_name, category::DOUBLE AS v
    FROM {cells("labelled", NUMERICAL, "row_no, status_group")}
    WHERE category IS NOT NULL
)"""

_NUMERIC_VALUES = union_all(
    f"SELECT row_no, label, '{name}' AS feature, {value}::DOUBLE AS v FROM labelled"
    for name, value in NUMERIC_FEATURES.items()
)

# Long format: one row per labelled record and feature, including one-hot indicators.
_FEATURE_VALUES = f"""
{_NUMERIC_VALUES}
UNION ALL
SELECT row_no, label, feature, (own.category IS NOT DISTINCT FROM known.category)::INT
FROM {cells("labelled", FEATURES.categories, "row_no, label")} AS own
JOIN {vocabulary(FEATURES.categories)} AS known USING (column_name)
"""

STATUS_SUMMARY = f"""
SELECT {CLASSES}[label + 1] AS status_group, count(*) AS n_rows,
    count(*) FILTER (NOT {IN_COUNTRY}) AS n_invalid_coordinates, avg({LIFETIME}) AS mean_lifetime
FROM {WITH_LABELS}
GROUP BY label
"""

STATUS_BY_CATEGORY = f"""
WITH labelled AS {LABELLED}
SELECT column_name, category, {_CLASS_BALANCE}
FROM {cells("labelled", [*CATEGORICAL, *FEATURES.categories], "label")}
GROUP BY column_name, category
"""

STATUS_BY_LIFETIME = f"""
SELECT {LIFETIME} AS lifetime, coalesce({AGE} > 1000, false) AS imputed, {_CLASS_BALANCE}
FROM {LABELLED}
GROUP BY lifetime, imputed
"""

DAYS_SINCE = f"""
SELECT row_no, id, max(date_recorded) OVER () AS as_of,
    if(status_group = 'functional', as_of - date_recorded, NULL)::INT AS days_since_functional
FROM {WITH_LABELS}
"""

PAIR_DENSITY = f"""
WITH labelled AS {LABELLED},
binned AS (
    SELECT *, if(low = high, 0, least(floor(20 * (v - low) / (high - low)), 19))::INT AS bin
    FROM (
        SELECT *, min(v) OVER whole AS low, max(v) OVER whole AS high
        FROM {_NUMBERS}
        WINDOW whole AS (PARTITION BY column_name)
    )
)
SELECT x.column_name AS col_x, y.column_name AS col_y, x.status_group,
    x.bin AS bin_x, y.bin AS bin_y, count(*) AS n_rows
FROM binned AS x JOIN binned AS y ON x.row_no = y.row_no AND x.column_no < y.column_no
GROUP BY ALL
"""

CLASS_DENSITY = f"""
WITH labelled AS {LABELLED},
shapes AS (
    SELECT column_name, status_group, stddev_samp(v) * count(*) ** (-0.2) AS bandwidth,
        min(v) - 3 * bandwidth AS low, max(v) + 3 * bandwidth AS high
    FROM {_NUMBERS}
    GROUP BY column_name, status_group
    HAVING min(v) < max(v)
),
grid AS (
    SELECT *, low + (high - low) * point_no / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM shapes)
)
SELECT column_name, status_group, point_no, x, bandwidth,
    avg(exp(-0.5 * ((x - v) / bandwidth) ** 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN {_NUMBERS} USING (column_name, status_group)
GROUP BY ALL
"""

CORR_MATRIX = f"""
WITH labelled AS {LABELLED},
classes AS (SELECT 'status_group_' || unnest({CLASSES}) AS feature),
variables AS (
    SELECT unnest({list(NUMERIC_FEATURES)}) AS feature
    UNION ALL SELECT feature FROM {vocabulary(FEATURES.categories)}
    UNION ALL SELECT feature FROM classes
),
observed AS (
    {_FEATURE_VALUES}
    UNION ALL
    SELECT row_no, label, feature, (feature = 'status_group_' || status_group)::INT
    FROM (SELECT *, 'status_group_' || unnest({CLASSES}) AS feature FROM labelled)
),
pairs AS (
    SELECT a.feature AS col_a, b.feature AS col_b, count(*) AS n_rows,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS corr
    FROM observed AS a JOIN observed AS b USING (row_no)
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY col_a, col_b
)
SELECT col_a, col_b, coalesce(n_rows, 0) AS n_rows, corr
FROM (
    SELECT feature AS col_a, unnest((SELECT list(feature) FROM variables)) AS col_b FROM variables
)
LEFT JOIN pairs USING (col_a, col_b)
"""

_CLASS_CORRELATIONS = ", ".join(
    f"""(n_{i} - n_rows * share_{i})
        / nullif(sqrt(n_rows * (n_all - n_rows) * share_{i} * (1 - share_{i})), 0) AS corr_{i}"""
    for i in range(3)
)

WIDE_TARGET_CORRELATION = f"""
WITH labelled AS {LABELLED},
counts AS (
    SELECT column_name, category, count(*) AS n_rows, {CLASS_COUNTS}
    FROM {cells("labelled", TEXT_COLUMNS, "label")}
    GROUP BY column_name, category
)
SELECT column_name, category, n_rows, {_CLASS_CORRELATIONS}
FROM (
    SELECT *, sum(n_rows) OVER whole AS n_all, sum(n_0) OVER whole / n_all AS share_0,
        sum(n_1) OVER whole / n_all AS share_1, sum(n_2) OVER whole / n_all AS share_2
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
WHERE category IS NOT NULL
"""

BEST_SPLITS = f"""
WITH labelled AS {LABELLED},
counts AS (
    SELECT feature, v AS threshold, {CLASS_COUNTS}
    FROM ({_FEATURE_VALUES})
    WHERE v IS NOT NULL
    GROUP BY feature, v
),
sides AS (
    SELECT feature, threshold,
        sum(n_0) OVER up AS l0, sum(n_1) OVER up AS l1, sum(n_2) OVER up AS l2,
        sum(n_0) OVER whole - l0 AS r0, sum(n_1) OVER whole - l1 AS r1,
        sum(n_2) OVER whole - l2 AS r2,
        (l0 + l1 + l2)::BIGINT AS n_left, (r0 + r1 + r2)::BIGINT AS n_right, n_left + n_right AS n
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY threshold)
),
best AS (
    SELECT feature, threshold,
        ((l0 ** 2 + l1 ** 2 + l2 ** 2) / n_left + (r0 ** 2 + r1 ** 2 + r2 ** 2) / n_right
            - ((l0 + r0) ** 2 + (l1 + r1) ** 2 + (l2 + r2) ** 2) / n) / n AS gain,
        n_left, n_right
    FROM sides
    WHERE n_right > 0
    QUALIFY max(gain) OVER (PARTITION BY feature) - gain < 1e-12
)
SELECT * FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)
"""

MAP_GRID = f"""
SELECT floor(longitude * 10)::INT AS cell_x, floor(latitude * 10)::INT AS cell_y,
    count(*) FILTER ({COLOR} = 'green') AS n_green,
    count(*) FILTER ({COLOR} = 'yellow') AS n_yellow,
    count(*) FILTER ({COLOR} = 'red') AS n_red,
    count(*) AS n_rows
FROM {WITH_LABELS}
WHERE {IN_COUNTRY}
GROUP BY cell_x, cell_y
"""

LABEL_COLORS = f"SELECT row_no, id, status_group, {COLOR} AS color FROM training_labels"

MAP_CAPTIONS = """
SELECT row_no, id, upper(wpt_name[1]) || lower(wpt_name[2:]) AS title,
    'source ' || coalesce(source, 'nan') AS hover_text
FROM training_values
"""
