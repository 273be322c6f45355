"""DuckDB reference SQL for the exact nearest-neighbour queries.

These statements compare every holdout record with every training record. They are the brute-force
baseline for testing the cell-based search and are only suitable for small tables.
"""

from wellcast.plans.shared_sql import (
    LABELLED,
    NUMERIC_FEATURES,
    SPLIT,
    scaled_numbers,
    union_all,
)
from wellcast.waterpoints import FEATURES, NEIGHBOUR_COUNTS

_DISTANCE = " + ".join(
    [
        f"(coalesce(q.{name}, 0) - coalesce(t.{name}, 0)) ** 2"
        for name in NUMERIC_FEATURES
    ]
    + [
        f"if(q.{name} = t.{name}, 0, (q.{name} IS NOT NULL)::INT + (t.{name} IS NOT NULL)::INT)"
        for name in FEATURES.categories
    ]
)

_RANKED_NEIGHBOURS = f"""
WITH points AS MATERIALIZED (
    SELECT row_no, id, status_group, label, {SPLIT} AS split, {", ".join(FEATURES.categories)},
        {scaled_numbers()}
    FROM {LABELLED}
),
ranked AS MATERIALIZED (
    SELECT q.row_no, q.id, q.status_group AS actual, t.label = q.label AS agrees,
        t.row_no AS neighbour, t.label,
        row_number() OVER (PARTITION BY q.row_no ORDER BY round({_DISTANCE}, 9), t.row_no) AS place
    FROM (SELECT * FROM points WHERE split = 'test') AS q
    LEFT JOIN points AS t ON t.split = 'train'
    QUALIFY place <= {max(NEIGHBOUR_COUNTS)}
)
"""

KNN_CLASSIFY = f"""
{_RANKED_NEIGHBOURS}
SELECT row_no, id, actual, arg_min(neighbour, place) AS nearest_row_no,
    (count(*) FILTER (label = 0))::INT AS votes_0,
    (count(*) FILTER (label = 1))::INT AS votes_1,
    (count(*) FILTER (label = 2))::INT AS votes_2,
    CASE WHEN 2 * votes_0 > count(*) THEN 'functional'
        WHEN 2 * votes_1 > count(*) THEN 'functional needs repair'
        WHEN 2 * votes_2 > count(*) THEN 'non functional' END AS predicted
FROM ranked
WHERE place <= 5
GROUP BY row_no, id, actual
"""

_TRIALS = union_all(
    f"""SELECT {k} AS k, count(*) AS n_holdout, count(*) FILTER (share > 0.5) AS n_correct
    FROM (SELECT avg(agrees::INT) AS share FROM ranked WHERE place <= {k} GROUP BY row_no)"""
    for k in NEIGHBOUR_COUNTS
)

KNN_SWEEP = f"""
{_RANKED_NEIGHBOURS}
SELECT *, n_correct / nullif(n_holdout, 0) AS accuracy,
    row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS is_best
FROM ({_TRIALS})
"""
