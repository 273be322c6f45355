"""Tests for profiling, encoding and correlation against NumPy, pandas and hand-computed values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit

from tests.support import assert_rows
from wellcast import waterpoints as wp
from wellcast.operators import correlation, encoding, profile
from wellcast.operators.encoding import TooManyCategoriesError, Vocabulary
from wellcast.operators.features import feature_names
from wellcast.operators.scaling import Ranges
from wellcast.plans import inspection, preparation
from wellcast.session import create_small_dataframe
from wellcast.sources.outputs import VersionedOutput


def test_describe_interpolates_and_skips_nulls(spark):
    rows = [
        (1, None, 5),
        (2, None, None),
        (3, None, None),
        (10, None, None),
        (None, None, None),
    ]
    df = create_small_dataframe(spark, rows, "x int, blank int, single int")
    expected = [
        ("x", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("blank", 0, *[None] * 7),
        ("single", 1, 5.0, None, *[5.0] * 5),
    ]
    assert_rows(profile.describe(df, df.columns), expected)


def test_bracketed_quartiles_are_exact(spark):
    """In the ``steps`` column, each quartile is interpolated across a large gap between values."""
    n, rng = 20_000, np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=n),
            "mostly_zero": rng.exponential(size=n) * (rng.random(n) < 0.3),
            "steps": rng.permutation(np.arange(n) // (n // 4) * 1e6 + rng.random(n)),
        }
    )
    df = spark.createDataFrame(pdf).repartition(7)
    expected = [(name, n, *stats[1:]) for name, stats in pdf.describe().items()]
    assert_rows(profile.describe(df, df.columns), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_statistics_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = pd.read_parquet(f"{data_dir}/training_values.parquet")

    for name, n_non_null, n_distinct in inspection.distinct_counts_approx(
        spark, data_dir
    ).collect():
        assert n_non_null == pdf[name].count()
        assert n_distinct == pytest.approx(pdf[name].nunique(), rel=0.03)

    for name, n_non_null, *quartiles in inspection.describe_approx(
        spark, data_dir
    ).collect():
        values = pdf[name].dropna()
        assert n_non_null == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (estimate is None) == values.empty
            assert (
                values.empty
                or (values < estimate).sum() <= (quantile + 0.001) * n_non_null + 1
            )
            assert (
                values.empty
                or (values <= estimate).sum() >= (quantile - 0.001) * n_non_null - 1
            )


def test_nulls_and_unseen_categories_encode_as_all_zeros(spark):
    vocabulary = Vocabulary.fit(
        create_small_dataframe(spark, [("b",), ("a.",), (None,)], "c string"), ["c"]
    )
    df = create_small_dataframe(spark, [("a.",), (None,), ("z",)], "c string")
    encoded_df = df.select(
        "c", vocabulary.indicators(), *vocabulary.codes(), vocabulary.count_unseen()
    )
    assert_rows(
        encoded_df, [("a.", [1, 0], 0, 0), (None, [0, 0], -1, 0), ("z", [0, 0], -1, 1)]
    )
    wide_df = df.select(*vocabulary.named_indicators())
    assert wide_df.columns == vocabulary.names == ["c_a.", "c_b"]
    assert_rows(wide_df, [(1, 0), (0, 0), (0, 0)])


def test_high_cardinality_requires_sparse_encoding(spark):
    df = spark.range(300).select(
        "id", format_string("%03d", "id").alias("name"), lit("x").alias("kind")
    )
    with pytest.raises(TooManyCategoriesError, match="sparse_indicators"):
        Vocabulary.fit(df, ["name"], max_size=299)
    vocabulary = encoding.vocabulary_table(df.filter("id < 200"), ["name", "kind"])
    encoded_df = encoding.sparse_indicators(df, vocabulary, ["name", "kind"], ["id"])
    assert_rows(
        encoded_df, [(i, 201, [i, 200] if i < 200 else [200]) for i in range(300)]
    )


def test_scaling_neither_clips_nor_divides_by_zero(spark):
    train_df = create_small_dataframe(
        spark, [(2, 5, None), (6, 5, None)], "x int, fixed int, blank int"
    )
    ranges = Ranges.fit(train_df, {name: col(name) for name in train_df.columns})
    scaled_df = spark.range(4, 9, 4).select(
        *[ranges.scale(n, col("id")) for n in train_df.columns]
    )
    assert_rows(scaled_df, [(0.5, -1.0, None), (1.5, 3.0, None)])


def test_feature_names_are_preserved_on_write(spark, small_dir, tmp_path):
    df = VersionedOutput(spark, str(tmp_path)).write(
        preparation.feature_table(spark, small_dir)
    )
    vocabulary = (
        preparation.category_vocabulary(spark, small_dir)
        .orderBy("indicator_no")
        .collect()
    )
    indicators = [row.feature for row in vocabulary]
    assert feature_names(df) == [
        "date_ns",
        *wp.FEATURES.numbers,
        "lifetime",
        *indicators,
    ]


def test_correlations_match_pandas_with_nulls_and_large_offsets(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "x": rng.normal(size=400),
            "far": rng.integers(0, 3, 400) + 1e13,
            "fixed": 0.1,
            "kind": rng.choice(["a", "b", None], 400),
        }
    )
    pdf["only_a"] = pdf["x"].where(pdf["kind"] == "a") ** 3
    rows = pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
    schema = "x double, far double, fixed double, kind string, only_a double"
    df = create_small_dataframe(spark, rows, schema)
    numeric_cols = {name: col(name) for name in df.columns if name != "kind"}

    encoded_pdf = pd.get_dummies(pdf.assign(far=pdf["far"] - 1e13), dtype=float)
    expected = [
        (
            a,
            b,
            len(encoded_pdf.dropna(subset=[a, b])),
            None if np.isnan(value) else value,
        )
        for (a, b), value in encoded_pdf.corr().unstack().items()
    ]
    matrix = correlation.corr_matrix(df, numeric_cols, Vocabulary.fit(df, ["kind"]))
    assert_rows(matrix, expected, tolerance=1e-9)
