from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows
from wellcast.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import SchemaError, require_schema


def test_new_version_fully_replaces_previous_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    previous_df = output.write(spark.range(5))
    output.write(spark.range(2))
    assert_rows(output.read(), [(0,), (1,)])
    assert previous_df.count() == 5


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.write(spark.range(1))
    with pytest.raises(KeyboardInterrupt), output.new_version() as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert_rows(output.read(), [(0,)])
    assert len(list(tmp_path.iterdir())) == 1
    assert output.write(spark.range(3)).count() == output.read().count() == 3


def test_uncommitted_version_is_ignored(spark, tmp_path):
    VersionedOutput(spark, str(tmp_path)).write(spark.range(1))
    spark.range(9).write.parquet(str(tmp_path / "v00000002-0a0a0a0a"))
    assert_rows(VersionedOutput(spark, str(tmp_path)).read(), [(0,)])


def test_write_preserves_unrelated_files_in_output_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    VersionedOutput(spark, str(tmp_path)).write(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_missing_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, str(tmp_path / "nothing")).read()


def test_require_schema_reports_missing_columns_and_type_mismatches(spark):
    df = spark.range(1).withColumn("name", lit(1))
    with pytest.raises(SchemaError, match="lack the columns a, b"):
        require_schema(df, {"a": "int", "id": "bigint", "b": "int"}, "rows")
    with pytest.raises(SchemaError, match="name is int instead of string"):
        require_schema(df, {"id": "bigint", "name": "string"}, "rows")


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    (tmp_path / "a.txt").write_text("kept")
    materialized_df = materialize(spark.read.text(str(tmp_path)))
    (tmp_path / "a.txt").write_text("gone")
    assert_rows(materialized_df, [("kept",)])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
