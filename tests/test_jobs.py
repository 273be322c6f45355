"""Tests for the outputs, reruns and restarts of write jobs, using synthetic CSV lines and reports."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from tests.support import assert_rows, collect_sorted_rows
from wellcast import waterpoints as wp
from wellcast.jobs import ingest, merging
from wellcast.plans import modelling
from wellcast.session import create_small_dataframe
from wellcast.sources import csv
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import ddl, read_table


def write_csv(path, schema, rows, *extra_lines):
    lines = [",".join(str(row.get(name, "")) for name in schema) for row in rows]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(schema), *lines, *extra_lines]))
    return str(path.parent)


def test_load_replaces_previous_load(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    first_dir = write_csv(
        tmp_path / "first/a.csv", wp.RECORD, [{"id": 1}] * 3, "cut short"
    )
    assert_rows(
        ingest.load_and_validate(spark, {"new": first_dir}, output_dir),
        [("new", 3, 1, 2, 3, 2)],
    )

    second_dir = write_csv(tmp_path / "second/b.csv", wp.RECORD, [{"id": 5}])
    assert_rows(
        ingest.load_and_validate(spark, {"new": second_dir}, output_dir),
        [("new", 1, 0, 0, 1, 0)],
    )
    records_df = spark.read.parquet(
        f"{VersionedOutput(spark, f'{output_dir}/new').current()}/table=records"
    )
    assert_rows(records_df.select("file_name", "id"), [("b.csv", 5)])
    assert dict(records_df.select(*wp.RECORD).dtypes) == wp.RECORD


def test_every_valid_test_record_gets_a_prediction(spark, awkward_dir):
    result = modelling.csv_to_submission(spark, awkward_dir)
    parsed_df = csv.parse_lines(
        read_table(spark, awkward_dir, "upload_test_lines"), wp.RECORD, "id"
    )
    assert collect_sorted_rows(result.select("id")) == collect_sorted_rows(
        csv.select_valid_records(parsed_df).select("id")
    )
    assert {row.status_group for row in result.collect()} <= set(wp.CLASSES)


def test_merge_upload_is_idempotent(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "table")
    lines_df = read_table(spark, awkward_dir, "upload_training_lines")
    merging.init_records_table(
        read_table(spark, awkward_dir, "training_values"), table_path
    )
    first_df = merging.merge_upload(
        lines_df, "line_no", table_path, str(tmp_path / "up")
    )
    rerun_df = merging.merge_upload(
        lines_df, "line_no", table_path, str(tmp_path / "up")
    )
    assert collect_sorted_rows(first_df.drop("action")) == collect_sorted_rows(
        rerun_df.drop("action")
    )
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert not ingest.IngestResult(
        VersionedOutput(spark, str(tmp_path / "up")).read()
    ).bad_lines.isEmpty()


def test_failed_merge_and_stale_report_leave_labels_unchanged(spark, tmp_path):
    def make_report(report_id, status, day):
        timestamp = datetime(2024, 1, day)
        return create_small_dataframe(
            spark, [(report_id, 1, status, timestamp, timestamp)], ddl(wp.REPORT)
        )

    table_path = str(tmp_path)
    merging.init_labels_table(
        create_small_dataframe(spark, [(1, 1, None)], ddl(wp.STORED_LABEL)), table_path
    )
    merging.merge_reports(make_report(1, "functional", 20), table_path)
    failing_id = expr("1 div (id - 1)")
    failing_df = (
        make_report(2, "non functional", 21).repartition(2).withColumn("id", failing_id)
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        merging.merge_reports(failing_df, table_path)
    merged_df = merging.merge_reports(make_report(3, "non functional", 19), table_path)
    assert_rows(merged_df.drop("reported_at"), [(1, "functional", 1, "unchanged")])
