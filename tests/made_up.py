"""Small synthetic test tables. Much of the data is intentionally malformed."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from wellcast import waterpoints as wp

LINE_SCHEMA = {"line_no": "bigint", "file_name": "string", "line_text": "string"}
MODEL_RUN_SCHEMA = {
    "run_id": "bigint",
    "family": "string",
    "setting_name": "string",
    "setting": "bigint",
}
SCHEMAS = {
    "training_values": wp.STORED_RECORD,
    "training_labels": wp.STORED_LABEL,
    "test_values": wp.STORED_RECORD,
    "upload_training_lines": LINE_SCHEMA,
    "upload_label_lines": LINE_SCHEMA,
    "upload_test_lines": LINE_SCHEMA,
    "status_reports": wp.REPORT,
    "model_runs": MODEL_RUN_SCHEMA,
    "run_scores": wp.RUN_SCORE,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_ID = 7
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "NA",
    "é",
    "é",
    "￮",
    "💧",
    'x "y", z',
    "b\\",
    "a.b`",
]
STATUSES = [
    *wp.CLASSES * 5,
    None,
    "",
    "Functional",
    "non functional ",
    "functional, needs repair",
]
VALUES_BY_COLUMN = {
    "date_recorded": [
        date(2021, 3, 14),
        date(2022, 12, 31),
        date(1969, 12, 31),
        date(2300, 1, 1),
    ],
    "amount_tsh": [0.0, -0.0, 0.25, 1e9, -3.5],
    "gps_height": [0, -12, 1500, 901],
    "longitude": [0.0, 29.067, 29.0669999, 40.35, 40.3500001, 35.0, -6.0, 33.3],
    "latitude": [0.0, -0.0, -11.85, -11.8500001, -0.883, -0.8829999, -6.0, 35.0, 6.0],
    "region_code": [1, 2, 99],
    "district_code": [4],
    "population": [0, 1, 250, 2**40],
    "construction_year": [0, 97, 1020, 1021, 1022, 1899, 1900, 2005, 2091, -5],
    "num_private": [None],
}
MALFORMED_FIELDS = [
    *[
        "",
        "NA",
        '"n/a"',
        "nan",
        '""',
        "+5",
        " 5",
        "5 ",
        "5.",
        ".5",
        "1e3",
        "1E+400",
        "0x1F",
        "1d",
    ],
    *[
        "-0",
        "007",
        '"12"',
        "9223372036854775807",
        "9223372036854775808",
        "٣",
        "Infinity",
    ],
    *[
        "2024-02-30",
        "2024-2-3",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "2024-01-01 00:00",
    ],
    *[
        '"open',
        'mid"dle',
        '"a"b',
        '"a""',
        '""""',
        "a,b",
        '"a,NA,b"',
        "#x",
        "\t",
        "a\rb\r",
    ],
]


def write_table(path, rows, schema):
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)
    return str(path)


def write_tables(folder, tables):
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def record(row_no, **overrides):
    """Build a stored record. ``id`` defaults to ``row_no`` and other columns default to null."""
    return {
        **dict.fromkeys(wp.STORED_RECORD),
        "row_no": row_no,
        "id": row_no,
        **overrides,
    }


def make_edge_case_tables(seed=0, n_rows=240):
    """Generate tables with nulls, ties, duplicates, edge values and a hot key (a third of rows)."""
    rng = random.Random(seed)

    def sample_id():
        return HOT_ID if rng.random() < 1 / 3 else rng.randrange(-10, n_rows // 2)

    def sample_nullable(choices):
        return None if rng.random() < 0.1 else rng.choice(choices)

    def make_records(n, texts):
        rows = []
        for _ in range(n):
            row = {
                name: sample_nullable(VALUES_BY_COLUMN.get(name, texts))
                for name in wp.RECORD
            }
            row |= {
                "id": sample_id(),
                "quantity_group": sample_nullable(["dry", "Dry", "low"]),
                "source": None,
            }
            rows.append(rng.choice(rows) if rows and rng.random() < 0.2 else row)
        return rows

    def make_labels():
        sampled = [
            {"id": sample_id(), "status_group": rng.choice(STATUSES)}
            for _ in range(n_rows)
        ]
        return [{"id": HOT_ID, "status_group": wp.CLASSES[0]}, *sampled]

    def number_and_shuffle(rows, column="row_no"):
        numbers = sorted(rng.sample(range(-50, 10**6), len(rows)))
        return rng.sample(
            [{**row, column: n} for n, row in zip(numbers, rows)], len(rows)
        )

    def make_csv_lines(rows, schema):
        texts = []
        for row in rows:
            fields = [_format_csv_field(row[name]) for name in schema]
            if rng.random() < 0.5:
                fields[rng.randrange(min(len(fields), 13))] = rng.choice(
                    MALFORMED_FIELDS
                )
            texts.append(",".join(fields[: -1 if rng.random() < 0.03 else None]))
        texts += [
            "",
            " ",
            ",".join(schema),
            ",".join(schema).upper(),
            "," * (len(schema) - 1),
        ]
        file_names = ["z.csv", "a b+c%20=é.csv", "001", "_hidden", "sub/folder:1.csv"]
        headers = [
            {"file_name": n, "line_text": ",".join(schema)}
            for n in [*file_names, "bare.csv"]
        ]
        body = [
            {"file_name": rng.choice(file_names), "line_text": text} for text in texts
        ]
        return number_and_shuffle(headers + body, "line_no")

    def make_report(report_id):
        # Includes times that fall in the daylight saving time gap in some time zones.
        reported_at = datetime(2024, 3, 9, 2, 30) + timedelta(
            hours=rng.randrange(0, 72, 12)
        )
        delay = timedelta(hours=rng.choice([0, 24, 700]), seconds=rng.choice([0, 1]))
        timestamps = {
            "reported_at": sample_nullable([reported_at]),
            "received_at": reported_at + delay,
        }
        return {
            "report_id": report_id,
            "id": sample_id(),
            "status_group": sample_nullable(STATUSES),
            **timestamps,
        }

    def make_run_score():
        scores = {
            f"score_{i}": sample_nullable([0.0, 0.2, 0.2, 0.5, 0.7, 1.0])
            for i in range(3)
        }
        return {"run_id": rng.choice([1, 1, 2, 3, 5, 77]), "id": sample_id(), **scores}

    reports = [make_report(report_id) for report_id in range(n_rows)]
    families = enumerate(["neural NET", "tree", "Tree", "never scored", "tree"], 1)
    return {
        "training_values": number_and_shuffle(make_records(n_rows, EDGE_CASE_TEXTS)),
        "training_labels": number_and_shuffle(make_labels()),
        "test_values": number_and_shuffle(
            make_records(n_rows // 4, [*EDGE_CASE_TEXTS, "unseen"])
        ),
        "upload_training_lines": make_csv_lines(
            make_records(n_rows * 2, EDGE_CASE_TEXTS), wp.RECORD
        ),
        "upload_label_lines": make_csv_lines(make_labels(), wp.LABEL),
        "upload_test_lines": make_csv_lines(
            make_records(n_rows // 4, EDGE_CASE_TEXTS), wp.RECORD
        ),
        "status_reports": reports + rng.choices(reports[:20], k=n_rows // 2),
        "model_runs": [
            {"run_id": i, "family": f, "setting": i % 2 or None} for i, f in families
        ],
        "run_scores": number_and_shuffle(
            [make_run_score() for _ in range(n_rows)] + [{"run_id": 9, "id": -99}]
        ),
    }


def _format_csv_field(value):
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
