"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from wellcast.sources.tables import Schema
from wellcast.waterpoints import FEATURES

CLASSES = "['functional', 'functional needs repair', 'non functional']"
LABEL = f"(list_position({CLASSES}, status_group) - 1)"

LONGITUDE_IN_RANGE = "coalesce(longitude BETWEEN 29.067e0 AND 40.35e0, false)"
LATITUDE_IN_RANGE = "coalesce(latitude BETWEEN -11.85e0 AND -0.883e0, false)"
IN_COUNTRY = f"({LONGITUDE_IN_RANGE} AND {LATITUDE_IN_RANGE})"

AGE = "(year(date_recorded) - construction_year::HUGEINT)"
LIFETIME = f"TRY_CAST(if({AGE} > 1000, 30, {AGE}) AS BIGINT)"
NANOSECONDS = "((date_recorded - DATE '1970-01-01')::HUGEINT * 86400000000000)"
NUMERIC_FEATURES = {
    "date_ns": NANOSECONDS,
    **{name: name for name in FEATURES.numbers},
    "lifetime": LIFETIME,
}

COLOR = """CASE status_group WHEN 'functional' THEN 'green' WHEN 'non functional' THEN 'red'
    ELSE 'yellow' END"""
DIGEST = "md5('1:' || id)"
SPLIT = f"if({DIGEST} < '3333', 'test', 'train')"

FIRST_LABELS = f"""(
    SELECT id, row_no AS label_row_no, status_group, {LABEL} AS label
    FROM training_labels
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
)"""
WITH_LABELS = f"(SELECT * FROM training_values LEFT JOIN {FIRST_LABELS} USING (id))"
LABELLED = f"(SELECT * FROM {WITH_LABELS} WHERE label IS NOT NULL)"
CLASS_COUNTS = ", ".join(f"count(*) FILTER (label = {i}) AS n_{i}" for i in range(3))

VALID_REPORTS = f"""(
    SELECT DISTINCT * FROM status_reports WHERE reported_at IS NOT NULL AND {LABEL} IS NOT NULL
)"""

FLAGGED_SCORES = """(
    SELECT *,
        coalesce(score_0 > 0.5, false)::INT AS flag_0,
        coalesce(score_1 > 0.5, false)::INT AS flag_1,
        coalesce(score_2 > 0.5, false)::INT AS flag_2,
        flag_0 + flag_1 + flag_2 AS n_flags,
        CASE WHEN flag_2 = 1 THEN 'non functional' WHEN flag_1 = 1 THEN 'functional needs repair'
            WHEN flag_0 = 1 THEN 'functional' END AS decoded
    FROM run_scores
)"""
EVALUATED_SCORES = f"""(
    SELECT *, n_flags = 1 AND [flag_0, flag_1, flag_2][label + 1] = 1 AS is_correct
    FROM {FLAGGED_SCORES} LEFT JOIN {FIRST_LABELS} USING (id)
)"""


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def cells(table: str, columns: Iterable[str], id_columns: str = "row_no") -> str:
    """Build SQL unpivoting to ``id_columns``, ``column_no``, ``column_name`` and ``category``."""
    selects = (
        f"SELECT {id_columns}, {i} AS column_no, '{name}' AS column_name, {name} AS category FROM {table}"
        for i, name in enumerate(columns)
    )
    return f"({union_all(selects)})"


def vocabulary(columns: Iterable[str]) -> str:
    return f"""(
        SELECT column_name, category,
            row_number() OVER (ORDER BY column_no, category) - 1 AS indicator_no,
            column_name || '_' || category AS feature, count(*) AS n_rows
        FROM {cells("training_values", columns)}
        WHERE category IS NOT NULL
        GROUP BY column_no, column_name, category
    )"""


def scaled_numbers() -> str:
    """Build a select list of numeric features, min-max scaled using ``training_values`` ranges."""
    return ", ".join(
        f"""({expr}::DOUBLE - (SELECT min({expr}::DOUBLE) FROM training_values)) / coalesce(
            (SELECT nullif(max({expr}::DOUBLE) - min({expr}::DOUBLE), 0) FROM training_values), 1
        ) AS {name}"""
        for name, expr in NUMERIC_FEATURES.items()
    )


def csv_fields(table: str, schema: Schema) -> str:
    """Build SQL that splits CSV lines into ``fields``, skipping headers and empty lines.

    ``has_shape`` is true for well-formed lines with the expected number of fields.
    """
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    null_tokens = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan'"
    return f"""(
        SELECT *,
            regexp_extract_all(line_text || ',', '({field_pattern}),', 1) AS written,
            len(written) = {len(schema)} AND array_to_string(written, ',') = line_text AS has_shape,
            [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS unquoted,
            [if(f IN ({null_tokens}), NULL, f) FOR f IN unquoted] AS fields
        FROM {table}
        WHERE line_text NOT IN ('', '{",".join(schema)}')
    )"""


def csv_value(field: str, data_type: str) -> str:
    """Build an expression that casts the field to ``data_type``, or yields null if invalid."""
    type_checks = {
        "string": "true",
        "bigint": f"regexp_full_match({field}, '-?[0-9]+')",
        "double": f"""regexp_full_match({field}, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(TRY_CAST({field} AS DOUBLE))""",
        "date": f"len({field}) = 10 AND TRY_CAST({field} AS DATE)::VARCHAR = {field}",
    }
    return f"if({type_checks[data_type]}, TRY_CAST({field} AS {data_type}), NULL)"


def csv_lines(table: str, schema: Schema) -> str:
    """Build SQL that parses CSV lines into typed columns, skipping headers and empty lines.

    For invalid lines, ``reason`` and ``column_name`` describe the error.
    """
    fields = {name: f"fields[{index}]" for index, name in enumerate(schema, 1)}
    typed_columns = ", ".join(
        f"{csv_value(fields[name], schema[name])} AS {name}" for name in schema
    )
    invalid_cases = " ".join(
        f"WHEN {fields[n]} IS NOT NULL AND {n} IS NULL THEN '{n}'" for n in schema
    )
    return f"""(
        SELECT *,
            CASE WHEN NOT has_shape THEN NULL WHEN fields[1] IS NULL THEN 'id' {invalid_cases} END
                AS column_name,
            CASE WHEN NOT has_shape THEN 'shape' WHEN fields[1] IS NULL THEN 'missing_id'
                WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, {typed_columns} FROM {csv_fields(table, schema)})
    )"""
