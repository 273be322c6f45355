import hashlib
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from wellcast import waterpoints as wp
from wellcast.functions import dates, hashing, labels, text, values
from wellcast.session import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def run(schema, rows, expression):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_small_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return run


def test_date_to_epoch_returns_nanoseconds_or_null_on_overflow(evaluate):
    days = [date(2011, 3, 14), date(1969, 12, 31), date(2300, 1, 1), None]
    epoch_nanos = evaluate("day date", days, dates.date_to_epoch(col("day")))
    assert epoch_nanos == [1300060800000000000, -86400 * 10**9, None, None]
    assert evaluate("day date", days, dates.date_to_double(col("day")))[2] > 2**63


def test_only_ages_above_limit_are_imputed(evaluate):
    rows = [
        (date(2011, 6, 1), year) for year in (1999, 0, 2013, 1011, 1010, None, -(2**63))
    ]
    schema = "date_recorded date, construction_year bigint"
    assert evaluate(schema, rows, wp.LIFETIME.years()) == [
        12,
        30,
        -2,
        1000,
        30,
        None,
        30,
    ]
    imputed = evaluate(schema, rows, wp.LIFETIME.is_imputed())
    assert imputed == [False, True, False, False, True, False, True]


def test_bounding_box_includes_edges_and_excludes_missing_coordinates(evaluate):
    points = [
        (35.0, -6.0),
        (0.0, 0.0),
        (None, -6.0),
        (29.067, -0.883),
        (29.0669999, -6.0),
    ]
    inside = evaluate("longitude double, latitude double", points, wp.in_country())
    assert inside == [True, False, False, True, False]


def test_bounding_box_repairs_swapped_coordinates_and_flipped_signs(evaluate):
    points = [
        (35.0, -6.0),
        (-6.0, 35.0),
        (35.0, 6.0),
        (6.0, -35.0),
        (0.0, 0.0),
        (35.0, None),
    ]
    repaired = evaluate(
        "x double, y double", points, wp.COUNTRY.repair(col("x"), col("y"))
    )
    assert repaired == [(35.0, -6.0)] * 4 + [None] * 2


def test_status_color_defaults_to_yellow(evaluate):
    statuses = ["functional", "non functional", "Functional", None]
    colors = evaluate("status string", statuses, wp.status_color(col("status")))
    assert colors == ["green", "red", "yellow", "yellow"]


def test_look_up_in_literal_map(evaluate):
    lookup_expr = values.look_up(col("key"), {'a"\\💧': 1, "": 2}, "string", "int")
    assert evaluate("key string", ['a"\\💧', "", "b", None], lookup_expr) == [
        1,
        2,
        None,
        None,
    ]


def test_only_the_first_letter_is_capitalized(evaluate):
    names = ["neural NET", "é", "", None]
    capitalized = evaluate("name string", names, text.capitalize(col("name")))
    assert capitalized == ["Neural net", "É", "", None]


def test_ratios_round_half_to_even(evaluate):
    ratios = [
        (count, total) for total in (1, 3, 8, 200, 1000) for count in range(total + 1)
    ]
    expected = [
        f"{round(Fraction(100 * count, total)) / 100:.2f}" for count, total in ratios
    ]
    formatted = text.format_ratio(col("n"), col("total"))
    assert evaluate("n bigint, total bigint", [*ratios, (0, 0)], formatted) == [
        *expected,
        None,
    ]


def test_spelling_variants_normalize_to_same_text(evaluate):
    spellings = ["Hand-Pump ", "HAND\u00a0 pump", "h\u00e1nd pump", '"hand", pump\\']
    spellings += ["ha\u0301nd pump \u2614\ufe0f"]
    assert set(
        evaluate("name string", spellings, text.normalize_text(col("name")))
    ) == {"hand pump"}
    assert evaluate("name string", ["Колодец 2"], text.normalize_text(col("name"))) == [
        "колодец 2"
    ]


@pytest.mark.parametrize(
    ("scores", "last", "only", "highest"),
    [
        ((0.5, 0.3, 0.2), None, None, 0),
        ((0.9, 0.1, 0.7), 2, None, 0),
        ((None, 0.6, 0.1), 1, 1, 1),
        ((0.1, 0.4, 0.4), None, None, 1),
        ((None, None, None), None, None, None),
    ],
)
def test_class_selection_strategies(evaluate, scores, last, only, highest):
    flags = labels.threshold_scores(labels.per_class("score", 3))
    top_class = labels.argmax_class(labels.per_class("score", 3))
    predictions = array(
        labels.last_flagged_class(flags), labels.single_flagged_class(flags), top_class
    )
    schema = "score_0 double, score_1 double, score_2 double"
    assert evaluate(schema, [scores], predictions) == [[last, only, highest]]


def test_folds_are_assigned_by_md5_of_key(evaluate):
    digests = [hashlib.md5(f"1:{key}".encode()).hexdigest() for key in range(-50, 500)]
    expected = [
        sum(bound < digest for bound in ("3333", "6666", "9999", "cccc"))
        for digest in digests
    ]
    fold = hashing.assign_fold(col("id"), n_folds=5, seed=1)
    assert evaluate("id bigint", range(-50, 500), fold) == expected


def test_split_fractions_must_sum_to_less_than_one(spark):
    with pytest.raises(ValueError, match="leave something"):
        hashing.assign_split(col("id"), {"test": 0.5, "validation": 0.5}, "train", 1)
