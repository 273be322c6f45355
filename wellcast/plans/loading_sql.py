"""DuckDB reference SQL for the loading queries."""

from wellcast.plans.shared_sql import (
    FIRST_LABELS,
    IN_COUNTRY,
    VALID_REPORTS,
    csv_fields,
    csv_lines,
    csv_value,
    union_all,
)
from wellcast.waterpoints import LABEL, RECORD

_COLUMNS = ", ".join(RECORD)
_LINES = {
    "upload_training_lines": csv_lines("upload_training_lines", RECORD),
    "upload_label_lines": csv_lines("upload_label_lines", LABEL),
    "upload_test_lines": csv_lines("upload_test_lines", RECORD),
}

CSV_SCAN = f"""
SELECT file_name, id, status_group FROM {_LINES["upload_label_lines"]} WHERE reason IS NULL
"""

CSV_SCAN_DATES = f"""
SELECT file_name, {_COLUMNS} FROM {_LINES["upload_training_lines"]} WHERE reason IS NULL
"""

CSV_SINK = "SELECT id, nullif(status_group, '') AS status_group FROM training_labels"

CSV_INFER_TYPES = f"""
SELECT file_name, column_name, count(field) AS n_filled,
    CASE WHEN n_filled = 0 THEN 'empty'
        WHEN n_filled = count({csv_value("field", "bigint")}) THEN 'bigint'
        WHEN n_filled = count({csv_value("field", "double")}) THEN 'double'
        WHEN n_filled = count({csv_value("field", "date")}) AND column_name = 'date_recorded'
            THEN 'date'
        ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, unnest({list(RECORD)}) AS column_name, unnest(fields) AS field
    FROM {csv_fields("upload_training_lines", RECORD)}
    WHERE has_shape
)
GROUP BY file_name, column_name
"""

CSV_BAD_LINES = union_all(
    f"""SELECT '{name}' AS table_name, line_no, file_name, line_text, reason, column_name
    FROM {lines_sql} WHERE reason IS NOT NULL"""
    for name, lines_sql in _LINES.items()
)

LOAD_AND_VALIDATE = union_all(f"""SELECT '{name}' AS table_name,
        count(*) FILTER (reason IS NULL) AS n_records,
        count(reason) AS n_bad_lines,
        n_records - count(DISTINCT id) FILTER (reason IS NULL) AS n_duplicate_ids,
        count(*) FILTER (reason IS NULL AND NOT {IN_COUNTRY}) AS n_invalid_coordinates,
        n_records - count(DISTINCT (longitude, latitude)) FILTER (reason IS NULL)
            AS n_duplicate_locations
    FROM {_LINES[name]}""" for name in ("upload_training_lines", "upload_test_lines"))

RECORD_UPSERT = f"""
SELECT {_COLUMNS},
    CASE WHEN NOT is_uploaded THEN 'kept'
        WHEN bool_and(is_uploaded) OVER (PARTITION BY id) THEN 'inserted'
        ELSE 'updated' END AS action
FROM (
    SELECT {_COLUMNS}, false AS is_uploaded, row_no FROM training_values
    UNION ALL
    SELECT {_COLUMNS}, true, line_no FROM {_LINES["upload_training_lines"]} WHERE reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY date_recorded DESC NULLS LAST, is_uploaded DESC, row_no DESC
) = 1
"""

LABEL_UPSERT = f"""
SELECT id, coalesce(report.status_group, stored.status_group) AS status_group, report_id,
    CASE WHEN label_row_no IS NULL THEN 'inserted'
        WHEN report_id IS NULL OR report.status_group = stored.status_group THEN 'unchanged'
        ELSE 'updated' END AS action
FROM {FIRST_LABELS} AS stored
FULL JOIN (
    SELECT * FROM {VALID_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
) AS report USING (id)
"""
