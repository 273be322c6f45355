"""Tests for streaming jobs with chunked, out-of-order input and crashes before a batch commit."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, regexp_extract

from tests import made_up
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows
from wellcast import waterpoints as wp
from wellcast.plans import streams_sql
from wellcast.sources.tables import read_table
from wellcast.streaming import monitors, records
from wellcast.streaming.runner import read_line_stream, read_table_stream
from wellcast.streaming.running import IncrementalTable

N_PIECES = 4


class StreamFeeder:
    """Writes input tables to a stream's source directories in chunks."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output = str(folder / "output")
        self.tables = set()

    def stream(self, name):
        self.tables.add(name)
        (self.folder / name).mkdir(exist_ok=True)
        return read_table_stream(
            self.spark, str(self.folder / name), made_up.SCHEMAS[name], 1
        )

    def deliver(self, *chunk_ids):
        for name in self.tables:
            rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
            random.Random(name).shuffle(rows)
            for chunk_id in chunk_ids:
                path = self.folder / name / f"{chunk_id}.parquet"
                made_up.write_table(
                    path, rows[chunk_id::N_PIECES], made_up.SCHEMAS[name]
                )

    def run(self, make_job):
        job = make_job()
        self.deliver(0, 1)
        job.catch_up()
        delete_last_commit(self.output)
        self.deliver(2, 3)
        return make_job().catch_up()


def delete_last_commit(output_dir):
    """Simulate a crash after the last batch was written but before it was committed."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{batch_id}*"),
        *commits_dir.glob(f".{batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "4"})
    return StreamFeeder(spark, awkward_dir, tmp_path)


def test_validation(arrivals):
    result = arrivals.run(
        lambda: records.validate_records(
            arrivals.stream("training_values"), arrivals.output
        )
    )
    assert_matches_sql(result, arrivals.data_dir, streams_sql.STREAM_VALIDATION)


@pytest.mark.parametrize("max_pending", [1, 16])
def test_latest_status(arrivals, max_pending):
    reports = arrivals.stream("status_reports")
    output = arrivals.output
    latest_df = arrivals.run(
        lambda: monitors.track_latest_status(reports, output, max_pending)
    )
    result = latest_df.drop("reported_at")
    assert_matches_sql(result, arrivals.data_dir, streams_sql.STREAM_LATEST_STATUS)


def test_daily_status(arrivals):
    reports = arrivals.stream("status_reports")
    result = arrivals.run(lambda: monitors.count_daily_status(reports, arrivals.output))
    assert_matches_sql(result, arrivals.data_dir, streams_sql.STREAM_DAILY_STATUS)


def test_deduplicates_reports_across_batches_with_same_timestamp(arrivals):
    def run_stream():
        return monitors.count_daily_status(reports, arrivals.output).catch_up()

    reports = arrivals.stream("status_reports")
    input_dir = arrivals.folder / "status_reports"
    arrivals.deliver(0)
    expected = collect_sorted_rows(run_stream())
    (input_dir / "again.parquet").write_bytes((input_dir / "0.parquet").read_bytes())
    # Fake a checkpoint entry so that the next batch gets the same millisecond timestamp.
    offsets_dir = Path(arrivals.output, "checkpoint", "offsets")
    offset_entry = (offsets_dir / "0").read_text()
    (offsets_dir / "1").write_text(
        offset_entry.replace('"logOffset":0', '"logOffset":1')
    )
    source_log_dir = Path(arrivals.output, "checkpoint", "sources", "0")
    source_entry = (
        (source_log_dir / "0").read_text().replace("/0.parquet", "/again.parquet")
    )
    (source_log_dir / "1").write_text(
        source_entry.replace('"batchId":0', '"batchId":1')
    )
    assert expected and collect_sorted_rows(run_stream()) == expected
    assert Path(arrivals.output, "checkpoint", "commits", "1").exists()


def test_accuracy(spark, arrivals):
    scores = arrivals.stream("run_scores")
    labels = read_table(spark, arrivals.data_dir, "training_labels")
    result = arrivals.run(
        lambda: monitors.track_accuracy(scores, labels, arrivals.output)
    )
    assert_matches_sql(result, arrivals.data_dir, streams_sql.STREAM_ACCURACY)


def test_label_join_salts_key_that_becomes_hot_after_stream_starts(spark, arrivals):
    inputs = arrivals.stream("training_values"), arrivals.stream("training_labels")
    assert records.join_with_labels(*inputs, arrivals.output).catch_up().isEmpty()
    n_salts = iter([2, 3])
    result = arrivals.run(
        lambda: records.join_with_labels(*inputs, arrivals.output, next(n_salts))
    )
    assert_matches_sql(result, arrivals.data_dir, streams_sql.STREAM_ATTACH_LABELS)

    partition = regexp_extract(input_file_name(), r"part-(\d+)", 1)
    sizes = dict(
        result.filter(col("id") == made_up.HOT_ID).groupBy(partition).count().collect()
    )
    assert len(sizes) == 4 and max(sizes.values()) < sum(sizes.values()) / 2


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    def run_stream():
        lines = read_line_stream(spark, str(tmp_path / "in"), files_per_batch=1)
        return (
            records.ingest_lines(lines, str(tmp_path / "out"))
            .catch_up()
            .drop("first_date")
        )

    # Synthetic uploads: records with only the id populated, and one truncated line.
    header = ",".join(wp.RECORD)
    valid_line = "1" + "," * 23
    (tmp_path / "in").mkdir()
    assert run_stream().isEmpty()
    (tmp_path / "in/b.csv").write_text(
        "\n".join([header, valid_line, valid_line, "1,2024"])
    )
    run_stream()
    delete_last_commit(tmp_path / "out")
    (tmp_path / "in/a.csv").write_text("\n".join([header, "", valid_line]))
    (tmp_path / "in/c.csv").write_text(header)
    assert_rows(run_stream(), [("a.csv", 1, 0, None), ("b.csv", 2, 1, None)])


def test_streamed_csv_files_are_parsed_with_their_own_headers(spark, tmp_path):
    values = {"id": "1", "date_recorded": "2024-03-05", "note": "made up for the test"}
    columns_by_file = {
        "plain.csv": list(wp.RECORD),
        "reversed.csv": ["note", *reversed(wp.RECORD)],
        "lacking.csv": [name for name in wp.RECORD if name != "latitude"],
    }
    (tmp_path / "in").mkdir()
    for file_name, columns in columns_by_file.items():
        line = ",".join(values.get(name, "") for name in columns)
        (tmp_path / "in" / file_name).write_text(
            "\n".join([",".join(columns), line, line])
        )
    job = records.ingest_lines(
        read_line_stream(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    loaded = [(name, 2, 0, date(2024, 3, 5)) for name in ("plain.csv", "reversed.csv")]
    assert_rows(
        job.catch_up().drop("first_date"), [*loaded, ("lacking.csv", 0, 2, None)]
    )


def make_running_total_table(spark, folder, max_pending=0):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    return IncrementalTable(
        spark, str(folder), spark.range(1).schema, sum_ids, max_pending
    )


def test_incremental_table_rejects_stream_after_checkpoint_loss(spark, tmp_path):
    table = make_running_total_table(spark, tmp_path)
    for batch_id in (0, 1, 1):
        table.add(spark.range(5, 6), batch_id)
    assert_rows(table.read(), [(10,)])
    with pytest.raises(RuntimeError, match="ahead"):
        table.add(spark.range(1), 0)


def test_incremental_table_deletes_only_its_own_superseded_versions(spark, tmp_path):
    make_running_total_table(spark, tmp_path).add(spark.range(1, 2), 0)
    table = make_running_total_table(spark, tmp_path, max_pending=1)
    for batch_id in range(1, 7):
        table.add(spark.range(1, 2), batch_id)
    assert_rows(table.read(), [(7,)])
    assert sorted(int(folder.name[1:9]) for folder in tmp_path.glob("*/v*")) == [
        0,
        4,
        5,
        6,
    ]
