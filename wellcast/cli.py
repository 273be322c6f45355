"""Command-line interface. Run ``python -m wellcast --help`` to list the commands."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wellcast import waterpoints as wp
from wellcast.jobs import (
    analysis,
    cleaning,
    ingest,
    merging,
    selection,
    submission,
    training,
)
from wellcast.plans.catalog import discover_queries
from wellcast.session import build_session
from wellcast.sources import headers
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import Schema, SchemaError, require_schema
from wellcast.streaming import monitors, records
from wellcast.streaming.runner import StreamJob, read_line_stream, read_table_stream
from wellcast.study import Study

LEARNERS = {
    "tree": wp.TREE,
    "forest": wp.FOREST,
    "small-forest": wp.SERVING_FOREST,
    "knn": wp.NEIGHBOURS,
    "network": wp.NETWORK,
    "deep-boosting": wp.DEEP_BOOSTING,
    "long-boosting": wp.LONG_BOOSTING,
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | StreamJob | None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wellcast").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        SchemaError,
        AnalysisException,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        parser.exit(1, f"{error}\n")

    if isinstance(result, StreamJob) and args.every:
        result.start(args.every).awaitTermination()
    elif isinstance(result, StreamJob):
        result.catch_up().show()
    elif result is not None:
        result.show()


def _analyse(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run the full analysis on a directory of tables, or resume an interrupted run."""
    return analysis.run_analysis(spark, given.data_dir, given.output)


def _submit(spark: SparkSession, given: Arguments) -> DataFrame:
    """Train on CSV records and labels, and write a submission for the test CSV."""
    paths = given.training_csv, given.labels_csv, given.test_csv, given.output
    return submission.csv_to_submission(
        spark, *paths, LEARNERS[given.learner], given.single_file
    )


def _load(spark: SparkSession, given: Arguments) -> DataFrame:
    """Load CSV records into a typed table and show a validation report."""
    return ingest.load_and_validate(spark, {"upload": given.records_csv}, given.output)


def _load_inferred(spark: SparkSession, given: Arguments) -> DataFrame | None:
    """Load any CSV files into a table, inferring the schema from the header and values."""
    return ingest.load_inferred(spark, given.csv, given.output, given.dates)


def _clean(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write cleaned records and show the repair counts."""
    cleaned_df = cleaning.clean_records(_table(spark, given.records, wp.STORED_RECORD))
    return cleaning.count_repairs(
        VersionedOutput(spark, given.output).write(cleaned_df)
    )


def _train(spark: SparkSession, given: Arguments) -> None:
    """Train on all labelled records and save the model."""
    study = replace(_load_study(spark, given), first_rows=given.first_rows)
    training.train_model(study, given.model, LEARNERS[given.learner])


def _compare(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show the best holdout accuracy of each model family."""
    return replace(
        _load_study(spark, given), first_rows=given.first_rows
    ).compare_models()


def _submit_best(spark: SparkSession, given: Arguments) -> DataFrame:
    """Clean the records, select the best model on a validation set, and write its submission."""
    study = _load_study(spark, given)
    unlabelled = _table(spark, given.unlabelled, wp.STORED_RECORD)
    return selection.submit_best_model(
        study.records, study.labels, unlabelled, given.output
    )


def _score(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write a saved model's predictions for a table of records."""
    return training.score_records(
        _table(spark, given.records), given.model, given.output
    )


def _merge_upload(spark: SparkSession, given: Arguments) -> DataFrame:
    """Upsert CSV records into a table with one current record per water point."""
    if given.start_from and not VersionedOutput(spark, given.table).exists():
        merging.init_records_table(
            _table(spark, given.start_from, wp.STORED_RECORD), given.table
        )
    lines, _ = headers.read_by_header(spark, given.records_csv, list(wp.RECORD))
    merged_df = merging.merge_upload(
        lines, "position", given.table, f"{given.table}/uploads"
    )
    return merged_df.groupBy("action").count()


def _merge_reports(spark: SparkSession, given: Arguments) -> DataFrame:
    """Upsert field reports into a table with one current label per water point."""
    if given.start_from and not VersionedOutput(spark, given.table).exists():
        merging.init_labels_table(
            _table(spark, given.start_from, wp.STORED_LABEL), given.table
        )
    merged_df = merging.merge_reports(
        _table(spark, given.reports, wp.REPORT), given.table
    )
    return merged_df.groupBy("action").count()


def _query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    result = discover_queries()[given.name](spark, given.data_dir)
    return (
        VersionedOutput(spark, given.output).write(result) if given.output else result
    )


def _stream_ingest(spark: SparkSession, given: Arguments) -> StreamJob:
    """Ingest CSV files of records as they arrive in a directory."""
    return records.ingest_lines(
        read_line_stream(spark, given.records_csv), given.output
    )


def _stream_validate(spark: SparkSession, given: Arguments) -> StreamJob:
    """Maintain a per-region validation report for a stream of records."""
    stream_df = read_table_stream(spark, given.records, wp.STORED_RECORD)
    return records.validate_records(stream_df, given.output)


def _stream_pair(spark: SparkSession, given: Arguments) -> StreamJob:
    """Join a stream of records with a stream of labels."""
    inputs = [(given.records, wp.STORED_RECORD), (given.labels, wp.STORED_LABEL)]
    streams = [read_table_stream(spark, path, schema) for path, schema in inputs]
    return records.join_with_labels(*streams, given.output)


def _stream_score(spark: SparkSession, given: Arguments) -> StreamJob:
    """Score a stream of records with a saved model."""
    stream_df = read_table_stream(spark, given.records, wp.STORED_RECORD)
    return records.score_records(stream_df, given.model, given.output)


def _stream_status(spark: SparkSession, given: Arguments) -> StreamJob:
    """Track each water point's latest status from a stream of reports."""
    return monitors.track_latest_status(
        read_table_stream(spark, given.reports, wp.REPORT), given.output
    )


def _stream_daily(spark: SparkSession, given: Arguments) -> StreamJob:
    """Maintain daily counts from a stream of reports."""
    return monitors.count_daily_status(
        read_table_stream(spark, given.reports, wp.REPORT), given.output
    )


def _stream_accuracy(spark: SparkSession, given: Arguments) -> StreamJob:
    """Track the accuracy of model runs from a stream of scores."""
    scores = read_table_stream(spark, given.scores, wp.RUN_SCORE)
    labels = _table(spark, given.labels, wp.STORED_LABEL)
    return monitors.track_accuracy(scores, labels, given.output)


def _load_study(spark: SparkSession, given: Arguments) -> Study:
    return Study(
        _table(spark, given.records, wp.STORED_RECORD),
        _table(spark, given.labels, wp.STORED_LABEL),
    )


def _table(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read a Parquet table or another command's output. For uploads, keep only valid records."""
    output = VersionedOutput(spark, path)
    df = output.read() if output.exists() else spark.read.parquet(path)
    if {"table", "line_text"} <= set(df.columns):
        df = ingest.IngestResult(df).records
    return require_schema(df, schema, f"rows of {path}") if schema else df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wellcast", description="Predict water point conditions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    add_command("analyse", _analyse, "data_dir", "output")
    add_command("load", _load, "records_csv", "output")
    inferred = add_command("load-inferred", _load_inferred, "csv", "output")
    inferred.add_argument(
        "--dates", nargs="*", default=(), help="the columns that hold dates"
    )
    add_command("clean", _clean, "records", "output")
    submit = add_command(
        "submit", _submit, "training_csv", "labels_csv", "test_csv", "output"
    )
    submit.add_argument(
        "--single-file", action="store_true", help="write one file, not parts"
    )
    train = add_command("train", _train, "records", "labels", "model")
    for command in (submit, train):
        command.add_argument("--learner", choices=LEARNERS, default="forest")
    for command in (train, add_command("compare", _compare, "records", "labels")):
        command.add_argument(
            "--first-rows", type=int, help="a quick run: learn from so many rows"
        )
    add_command(
        "submit-best", _submit_best, "records", "labels", "unlabelled", "output"
    )
    add_command("score", _score, "records", "model", "output")

    for command in (
        add_command("merge-upload", _merge_upload, "records_csv", "table"),
        add_command("merge-reports", _merge_reports, "reports", "table"),
    ):
        command.add_argument(
            "--start-from", help="the rows for a table that does not exist yet"
        )

    for command in (
        add_command("stream-ingest", _stream_ingest, "records_csv", "output"),
        add_command("stream-validate", _stream_validate, "records", "output"),
        add_command("stream-pair", _stream_pair, "records", "labels", "output"),
        add_command("stream-score", _stream_score, "records", "model", "output"),
        add_command("stream-status", _stream_status, "reports", "output"),
        add_command("stream-daily", _stream_daily, "reports", "output"),
        add_command("stream-accuracy", _stream_accuracy, "scores", "labels", "output"),
    ):
        command.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )

    queries = discover_queries()
    query = add_command("query", _query)
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the whole result there")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {q.__doc__.splitlines()[0]}" for name, q in queries.items()
    )
    return parser
