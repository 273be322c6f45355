"""DuckDB reference SQL for the model run queries."""

from wellcast.plans.shared_sql import CLASSES, FLAGGED_SCORES, EVALUATED_SCORES

SCORE_FLAGS = (
    f"SELECT row_no, run_id, id, flag_0, flag_1, flag_2, n_flags FROM {FLAGGED_SCORES}"
)

DECODE_LABEL = f"""
SELECT row_no, run_id, id, flag_0, flag_1, flag_2, decoded AS status_group FROM {FLAGGED_SCORES}
"""

CARRY_FORWARD = f"""
SELECT scored.row_no, scored.run_id, scored.id, decided.row_no AS from_row_no,
    decided.decoded AS status_group
FROM run_scores AS scored
ASOF LEFT JOIN (SELECT * FROM {FLAGGED_SCORES} WHERE n_flags > 0) AS decided
    ON scored.run_id = decided.run_id AND scored.row_no >= decided.row_no
"""

PREDICTION_TABLE = f"""
SELECT run_id, id,
    coalesce(decoded, if(best IS NULL, NULL, {CLASSES}[list_position(scores, best)]))
        AS status_group
FROM (SELECT *, [score_0, score_1, score_2] AS scores, list_max(scores) AS best FROM {FLAGGED_SCORES})
"""

EXACT_MATCH_ACCURACY = f"""
SELECT run_id, family, setting, count(row_no) AS n_scored, count(label) AS n_judged,
    count(label) FILTER (is_correct) AS n_correct,
    count(label) FILTER (n_flags = 0) AS n_no_flag,
    count(label) FILTER (n_flags > 1) AS n_many_flags,
    n_correct / nullif(n_judged, 0) AS accuracy
FROM model_runs LEFT JOIN {EVALUATED_SCORES} USING (run_id)
GROUP BY run_id, family, setting
"""

CONFUSION_MATRIX = f"""
SELECT run_id, status_group AS actual, decoded AS predicted, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY run_id, status_group) AS share_of_actual
FROM {EVALUATED_SCORES}
WHERE label IS NOT NULL
GROUP BY run_id, status_group, decoded
"""

MODEL_LEADERBOARD = f"""
SELECT family, row_number() OVER (ORDER BY first_run)::INT AS family_no, run_id, setting,
    n_correct, accuracy,
    upper(family[1]) || lower(family[2:]) || ': '
        || printf('%.2f', round_even(100 * n_correct / n_judged, 0) / 100) AS report
FROM (
    SELECT *, min(run_id) OVER (PARTITION BY family) AS first_run
    FROM ({EXACT_MATCH_ACCURACY})
    WHERE n_judged > 0
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY accuracy DESC, run_id) = 1
)
"""

ACCURACY_BY_REGION = f"""
SELECT run_id, region_code, count(*) AS n_judged, count(*) FILTER (is_correct) AS n_correct,
    n_correct / n_judged AS accuracy,
    count(*) FILTER (label = 2 AND flag_2 = 0) AS n_missed_failures
FROM {EVALUATED_SCORES}
LEFT JOIN (
    SELECT id, region_code FROM training_values
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
) USING (id)
WHERE label IS NOT NULL
GROUP BY run_id, region_code
"""
