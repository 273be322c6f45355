"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from wellcast.plans.shared_sql import (
    IN_COUNTRY,
    EVALUATED_SCORES,
    LABEL,
    VALID_REPORTS,
    csv_lines,
)
from wellcast.waterpoints import RECORD

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (reason IS NULL) AS n_records, count(reason) AS n_bad_lines,
    min(date_recorded) FILTER (reason IS NULL) AS first_date,
    max(date_recorded) FILTER (reason IS NULL) AS last_date
FROM {csv_lines("upload_training_lines", RECORD)}
GROUP BY file_name
"""

STREAM_VALIDATION = f"""
SELECT region_code, count(*) AS n_rows, count(*) FILTER (NOT {IN_COUNTRY}) AS n_invalid_coordinates,
    n_rows - count(DISTINCT id) AS n_duplicate_ids,
    n_rows - count(DISTINCT (longitude, latitude)) AS n_duplicate_locations
FROM training_values
GROUP BY region_code
"""

STREAM_ATTACH_LABELS = f"""
SELECT v.row_no, l.row_no AS label_row_no, id, date_recorded, status_group
FROM training_values AS v JOIN training_labels AS l USING (id)
WHERE {LABEL} IS NOT NULL
"""

STREAM_LATEST_STATUS = f"""
SELECT id, report_id, status_group, count(*) OVER (PARTITION BY id) AS n_reports
FROM {VALID_REPORTS}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
"""

STREAM_DAILY_STATUS = f"""
SELECT reported_at::DATE AS report_date, status_group, count(*) AS n_reports,
    count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS n_late
FROM {VALID_REPORTS}
GROUP BY report_date, status_group
"""

STREAM_ACCURACY = f"""
SELECT run_id, count(*) AS n_scored, count(label) AS n_judged,
    count(label) FILTER (is_correct) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy
FROM {EVALUATED_SCORES}
GROUP BY run_id
"""
