"""Test strict CSV parsing. All lines are synthetic, and many are intentionally malformed."""

import gzip
from datetime import date
from itertools import product
from pathlib import Path

from pyspark.sql.functions import col

from tests.made_up import LINE_SCHEMA
from tests.support import assert_rows, collect_sorted_rows
from wellcast.jobs import ingest
from wellcast.session import create_small_dataframe
from wellcast.sources import csv
from wellcast.sources.headers import infer_schema
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import ddl, read_table

SCHEMA = {"id": "bigint", "day": "date", "amount": "double", "name": "string"}


def parse(spark, texts, schema=SCHEMA, key="id"):
    lines_df = create_small_dataframe(
        spark, [(i, "a.csv", text) for i, text in enumerate(texts)], ddl(LINE_SCHEMA)
    )
    return {
        row.line_text: row for row in csv.parse_lines(lines_df, schema, key).collect()
    }


def reference_split_line(line):
    """Split a CSV line into fields with a state machine. Return ``None`` for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_valid_lines_are_cast_to_schema_types(spark):
    expected = {
        '1,2024-02-29,-1.5e2,"x ""y"", z"': (1, date(2024, 2, 29), -150.0, 'x "y", z'),
        '"2",NA,"",n/a': (2, None, None, None),
        "-3,null,7, back\\slash ": (-3, None, 7.0, " back\\slash "),
    }
    parsed = parse(spark, [*expected, "", "id,day,amount,name"])
    assert {line: (row.record, row.reason) for line, row in parsed.items()} == {
        line: (record, None) for line, record in expected.items()
    }


def test_invalid_lines_report_first_error(spark):
    expected = {
        "1,2024-01-01,5": ("shape", None),
        ",soon,5,a,extra": ("shape", None),
        '1,2024-01-01,5,"open': ("shape", None),
        "NA,soon,5,a": ("missing_id", "id"),
        "1,2024-02-30,about 5,a": ("bad_value", "day"),
        "1,,1e999,a": ("bad_value", "amount"),
        "9223372036854775808,,,": ("bad_value", "id"),
        "+1,,,": ("bad_value", "id"),
    }
    parsed = parse(spark, expected)
    assert {
        line: (row.reason, row.column_name) for line, row in parsed.items()
    } == expected


def test_large_quoted_field_is_not_truncated(spark):
    (row,) = parse(spark, ['1,,,"' + 'a""b,' * 200_000 + '"']).values()
    assert row.record.name == 'a"b,' * 200_000


def test_all_short_lines_match_reference_parser(spark):
    fragments = ['"', ",", "NA", " ", "\\", "\0"]
    lines = [
        "".join(line)
        for length in range(1, 7)
        for line in product(fragments, repeat=length)
    ]
    for line, row in parse(
        spark, lines, {"left": "string", "right": "string"}, key=None
    ).items():
        fields = reference_split_line(line) or []
        assert (row.reason is None) == (len(fields) == 2), line
        if row.reason is None:
            assert list(row.record) == [
                None if f in csv.NULL_TOKENS else f for f in fields
            ], line


def test_split_line_matches_reference_for_any_field_count(spark):
    lines = [
        "".join(line) for length in range(7) for line in product('",a\r', repeat=length)
    ]
    df = create_small_dataframe(spark, zip(lines), "line string")
    for line, fields in df.select("line", csv.split_line(col("line"))).collect():
        assert fields == reference_split_line(line), line


def test_columns_are_matched_by_header_name(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "plain.csv": "id,day,amount,name\n1,,1.5,a",
        "reversed.csv": "name,amount,day,id\n" * 2 + '"b,""",2.5,NA,2\n' * 200,
        "extra.csv": '\nnote,"id",name,amount,day,id\nx,3,c,3.5,2024-01-01,9\n3,c,3.5,\nx,3,c,?,,',
        "lacking.csv": "name,id,Day\nd,4,",
        "bare.csv": "id,day,name",
        "headless.csv": "5,,5.5,e",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
    upload = ingest.load_upload(
        spark, str(tmp_path / "in"), SCHEMA, str(tmp_path / "out")
    )

    valid_rows = [
        (1, None, 1.5, "a"),
        (3, date(2024, 1, 1), 3.5, "c"),
        (5, None, 5.5, "e"),
    ]
    assert_rows(
        upload.records.select(*SCHEMA), valid_rows + [(2, None, 2.5, 'b,"')] * 200
    )
    invalid_rows = [("3,c,3.5,", "shape", None), ("x,3,c,?,,", "bad_value", "amount")]
    assert_rows(
        upload.bad_lines.drop("file_name"),
        [*invalid_rows, ("d,4,", "missing_column", "day")],
    )
    rejected_df = VersionedOutput(spark, f"{tmp_path}/out/rejected_files").read()
    assert_rows(
        rejected_df, [("lacking.csv", ["day", "amount"]), ("bare.csv", ["amount"])]
    )


def test_schema_inference_does_not_coerce_values_to_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,big,day,none\n1,1,2024-01-01,\nNA,2,2024-02-30,\n1,2"
    )
    (tmp_path / "b.csv").write_text("none,day,big,n\n,,9223372036854775808,-3")
    df = ingest.load_inferred(
        spark, f"{tmp_path}/*.csv", str(tmp_path / "out"), ["day"]
    )
    assert (
        df.schema.simpleString() == "struct<n:bigint,big:double,day:string,none:double>"
    )
    expected = [(1, 1.0, "2024-01-01"), (None, 2.0, "2024-02-30"), (-3, 2.0**63, None)]
    assert_rows(df.drop("none"), expected)


def test_reads_files_with_crlf_bom_or_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfid,day,amount,name\r\n1,,2,x\r\n\r\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"id,day,amount,name\n2,,,y"))
    records_df = csv.read_csv(spark, str(tmp_path), SCHEMA, "id")
    assert_rows(
        records_df, [("a.csv", 1, None, 2.0, "x"), ("b.csv.gz", 2, None, None, "y")]
    )
    assert csv.bad_lines(
        csv.parse_lines(csv.read_lines(spark, str(tmp_path)), SCHEMA)
    ).isEmpty()


def test_preserves_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "a b+c é%20.csv").write_text("1")
    assert csv.read_lines(spark, str(tmp_path)).first().file_name == "a b+c é%20.csv"


def test_position_preserves_line_order_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.csv").write_text("\n".join(map(str, range(100))))
    (tmp_path / "b.csv").write_text("\n".join(map(str, range(100, 2000))))
    lines = csv.read_lines(spark, str(tmp_path)).orderBy("position").collect()
    assert [int(line.line_text) for line in lines] == list(range(2000))


def test_unpacking_preserves_line_order_across_files(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = read_table(spark, awkward_dir, "upload_label_lines")
    actual_df = csv.read_lines(
        spark, csv.write_in_order(lines_df, str(tmp_path / "out"))
    )
    expected = lines_df.orderBy("line_no").select("line_text").collect()
    assert actual_df.orderBy("position").select("line_text").collect() == expected


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,day,amount,name\n1,2024-01-01,5,NA\n")
    (tmp_path / "b.csv").write_text("id,day,amount,name\n2,,5.5,\n")
    assert list(infer_schema(spark, str(tmp_path), ["day"]).items()) == list(
        SCHEMA.items()
    )
    assert infer_schema(spark, str(tmp_path))["day"] == "string"


def test_csv_round_trips_exactly(spark, tmp_path):
    rows = [(2**62, date(2024, 1, 2), 0.1, ' a "b", c\\ '), (-1, None, None, None)]
    df = create_small_dataframe(spark, rows, ddl(SCHEMA)).repartition(2)
    path = str(tmp_path / "out")
    csv.write_csv(df, path, single_file=True)
    (output_file,) = Path(path).glob("*.csv")
    assert output_file.read_text().splitlines()[0] == "id,day,amount,name"
    assert collect_sorted_rows(
        csv.read_written_csv(spark, path, SCHEMA)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        csv.read_csv(spark, path, SCHEMA).drop("file_name")
    ) == collect_sorted_rows(df)
