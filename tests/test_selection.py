"""Tests for model selection, model promotion and feature export."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.support import assert_rows
from wellcast import waterpoints as wp
from wellcast.jobs import export
from wellcast.operators.encoding import Vocabulary
from wellcast.session import create_small_dataframe
from wellcast.sources import csv
from wellcast.sources.tables import ddl, read_table


def test_export_preserves_indicator_column_names(spark, tmp_path):
    def make_df(*rows):
        records = [
            made_up.record(row_no, **row).values() for row_no, row in enumerate(rows)
        ]
        return create_small_dataframe(spark, records, ddl(wp.STORED_RECORD))

    sources = ["Dam", "a.b `c`, (d)", "class_x", "dam", "dam "]
    train_df = make_df(
        *[{"source": source} for source in sources], {"source_class": "x"}
    )
    test_df = make_df({"source": "dam", "source_class": "x"}, {"source": "unseen"})
    vocabulary = Vocabulary.fit(train_df, wp.FEATURES.categories)
    listing = export.export_features(
        {"old": train_df, "new": test_df}, vocabulary, str(tmp_path)
    )

    indicator_names = [*[f"source_{source}" for source in sources], "source_class_x_"]
    for name in ("old", "new"):
        (version_dir,) = tmp_path.glob(f"{name}/v*")
        assert pq.read_table(version_dir).column_names[12:] == indicator_names
    expected = [("old", row_no, [name]) for row_no, name in enumerate(indicator_names)]
    expected += [("new", 0, ["source_dam", "source_class_x_"]), ("new", 1, [])]
    assert_rows(listing.select("table_name", "row_no", "set_columns"), expected)
