"""Tests that large label tables never pass through driver memory, using synthetic CSV lines."""

import pytest

from tests.support import assert_rows, get_final_plan
from tests.test_jobs import write_csv
from wellcast import waterpoints as wp
from wellcast.jobs.ingest import load_upload
from wellcast.operators import joins
from wellcast.study import Study


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    """Return labels over the broadcast row limit despite a small file size. Id 0 has two labels."""
    folder = tmp_path_factory.mktemp("labels")
    ids = range(joins.MAX_BROADCAST_ROWS + 1)
    rows = [{"id": i, "status_group": wp.CLASSES[i % 3]} for i in ids]
    path = write_csv(folder / "in/a.csv", wp.LABEL, rows, "0,non functional")
    return load_upload(spark, path, wp.LABEL, str(folder / "out")).records


def test_large_label_table_is_joined_without_broadcast(spark, labels):
    study = Study(
        spark.range(2 * joins.MAX_BROADCAST_ROWS), labels, label_order="position"
    )
    assert "Broadcast" not in get_final_plan(study.with_labels.groupBy("label").count())
    assert "Broadcast" not in get_final_plan(study.labelled.groupBy("label").count())
    expected = [(i, i % 3) for i in range(joins.MAX_BROADCAST_ROWS + 1)]
    assert_rows(study.labelled.select("id", "label"), expected)


def test_small_label_table_is_broadcast(spark, labels):
    joined_df = wp.with_labels(spark.range(4), labels.filter("id < 3"), "position")
    assert "BroadcastHashJoin" in get_final_plan(joined_df)
    assert_rows(joined_df.select("id", "label"), [(0, 0), (1, 1), (2, 2), (3, None)])
