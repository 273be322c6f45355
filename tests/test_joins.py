import pytest

from tests.support import assert_rows
from wellcast.operators import joins, skew
from wellcast.operators.merge import upsert
from wellcast.session import create_small_dataframe


@pytest.fixture
def labels(spark):
    rows = [(1, 20, "b"), (1, 10, None), (3, 30, "c"), (None, 40, "d")]
    return create_small_dataframe(spark, rows, "id bigint, position int, status string")


def test_join_uses_first_match_even_if_value_is_null(spark, labels):
    joined_df = joins.join_first_match(spark.range(1, 3), labels, "id", "position")
    assert_rows(joined_df, [(1, 10, None), (2, None, None)])


def test_strict_join_reports_missing_key(spark, labels):
    assert (
        joins.join_first_match(
            spark.range(1, 2), labels, "id", "position", strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="No row has the id 2"):
        joins.join_first_match(
            spark.range(1, 3), labels, "id", "position", strict=True
        ).count()


def test_full_outer_join_keeps_unmatched_rows(spark, labels):
    joined_df = joins.full_outer_join_skewed(
        spark.range(1, 3).selectExpr("id", "-id AS own"), labels, "id"
    )
    expected = [
        (1, -1, 20),
        (1, -1, 10),
        (2, -2, None),
        (3, None, 30),
        (None, None, 40),
    ]
    assert_rows(joined_df.drop("status"), expected)


def test_salted_outer_join_rejects_replicating_preserved_side(spark, labels):
    salt_buckets = skew.plan_salt_buckets(labels, ["id"], rows_per_lane=1)
    assert_rows(salt_buckets, [(1, 2)])
    with pytest.raises(ValueError, match="left join"):
        skew.join_salted(
            spark.range(3), labels, ["id"], "left", right_lanes=salt_buckets
        )


def test_upsert_replaces_whole_rows_and_treats_null_as_oldest(spark):
    schema = "id int, day int, value string"
    target_df = create_small_dataframe(
        spark, [(1, 5, "old"), (2, 5, "old"), (3, None, "old")], schema
    )
    updates_df = create_small_dataframe(
        spark, [(1, 5, None), (2, None, "new"), (4, None, None)], schema
    )
    merged_df = upsert(target_df, updates_df, "id", ["day"]).drop("before")
    unchanged_rows = [(2, 5, "old", False), (3, None, "old", False)]
    assert_rows(merged_df, [(1, 5, None, True), *unchanged_rows, (4, None, None, True)])
