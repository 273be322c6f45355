import pytest

from wellcast.cli import main
from wellcast.plans.catalog import discover_queries
from wellcast.plans.loading import unpack_upload
from wellcast.sources.outputs import VersionedOutput


@pytest.fixture
def paths(spark, small_dir, tmp_path):
    """Map the uppercase placeholders in the test commands to paths."""
    return {
        "DATA": small_dir,
        "RECORDS": f"{small_dir}/training_values.parquet",
        "LABELS": f"{small_dir}/training_labels.parquet",
        "REPORTS": f"{small_dir}/status_reports.parquet",
        "SCORES": f"{small_dir}/run_scores.parquet",
        "CSV": unpack_upload(spark, small_dir, "upload_training_lines"),
        "LABEL_CSV": unpack_upload(spark, small_dir, "upload_label_lines"),
        "MODEL": str(tmp_path / "model"),
        "OUT": str(tmp_path / "out"),
    }


def run(command, paths):
    main([paths.get(arg, arg) for arg in command.split()])


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("load CSV OUT", "n_bad_lines"),
        ("load-inferred LABEL_CSV OUT", "non functional"),
        ("clean RECORDS OUT", "estimated"),
        ("submit CSV LABEL_CSV CSV OUT --learner tree --single-file", "non functional"),
        ("merge-upload CSV OUT --start-from RECORDS", "kept"),
        ("merge-reports REPORTS OUT --start-from LABELS", "unchanged"),
        ("query status_summary DATA --output OUT", "functional needs"),
        ("stream-ingest CSV OUT", "training_values_0"),
        ("stream-validate RECORDS OUT", "n_duplicate_ids"),
        ("stream-pair RECORDS LABELS OUT", "non functional"),
        ("stream-status REPORTS OUT", "non functional"),
        ("stream-daily REPORTS OUT", "2024-"),
        ("stream-accuracy SCORES LABELS OUT", "n_correct"),
    ],
)
def test_command_prints_result(paths, capsys, command, shown):
    run(command, paths)
    assert shown in capsys.readouterr().out


def test_training_and_scoring_are_separate_commands(spark, paths):
    run("train RECORDS LABELS MODEL --learner tree --first-rows 500", paths)
    run("score RECORDS MODEL OUT", paths)
    assert VersionedOutput(spark, paths["OUT"]).read().count() == 600

    load_dir = f"{paths['OUT']}/loaded"
    run("load CSV OUT", paths | {"OUT": load_dir})
    run("score RECORDS MODEL OUT", paths | {"RECORDS": f"{load_dir}/upload"})
    report = VersionedOutput(spark, f"{load_dir}/validation").read().first()
    assert (
        VersionedOutput(spark, paths["OUT"]).read().count() == report.n_records
        and report.n_bad_lines
    )


def test_invalid_input_exits_with_error_message(paths, capsys):
    with pytest.raises(SystemExit):
        run("clean LABELS OUT", paths)
    assert "lack the columns date_recorded" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in discover_queries())
