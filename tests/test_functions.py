"""Tests for column expressions on edge cases where a naive Spark call gives the wrong result."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from wardmill.functions import clock, text
from wardmill.functions.rules import Rule, RuleSet


def evaluate(spark, expression, **columns):
    inputs = [
        lit(value).cast(dtype).alias(name) for name, (value, dtype) in columns.items()
    ]
    return spark.range(1, numPartitions=1).select(*inputs).select(expression).first()[0]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2020-12-31 23:59:50", "2021-01-01 00:00:10", [1, 1, 1, 0]),
        ("2021-01-01 00:00:10", "2020-12-31 23:59:50", [-1, -1, -1, -1]),
        # These two dates are DST transitions in the session time zone.
        ("2021-03-14 01:30:00", "2021-03-14 02:30:00", [60, 1, 0, 60]),
        ("2021-11-07 00:30:00", "2021-11-07 02:30:00", [120, 2, 0, 120]),
        ("2021-01-01 10:00:00.000001", "2021-01-01 10:01:00", [1, 0, 0, 0]),
        (None, "2021-01-01", [None] * 4),
    ],
)
def test_time_differences_use_wall_clock_time(spark, start, end, expected):
    diff_functions = (
        clock.minutes_crossed,
        clock.hours_crossed,
        clock.midnights_crossed,
        clock.whole_minutes_between,
    )
    diffs = array(*[func("a", "b") for func in diff_functions])
    assert (
        evaluate(spark, diffs, a=(start, "timestamp_ntz"), b=(end, "timestamp_ntz"))
        == expected
    )


def test_weekday_name_returns_full_name(spark):
    assert (
        evaluate(spark, clock.weekday_name("day"), day=("2024-01-01", "date"))
        == "Monday"
    )


@pytest.mark.parametrize(
    ("cell", "expected"),
    [("2020/1/5", date(2020, 1, 5)), ("2024-02-29", date(2024, 2, 29))]
    + [
        (cell, None)
        for cell in ("2023-2-29", "1/5/2020", "2020", "0000-1-1", "2020-1-5\n", "")
    ],
)
def test_try_parse_date_parses_only_valid_dates(spark, cell, expected):
    assert (
        evaluate(spark, clock.try_parse_date("cell"), cell=(cell, "string")) == expected
    )


@pytest.mark.parametrize(
    ("number", "expected"),
    [(12, "0000012"), (12345678, "12345678"), (-4, "-000004"), (None, None)],
)
def test_zero_pad_does_not_truncate(spark, number, expected):
    assert evaluate(spark, text.zero_pad(col("n"), 7), n=(number, "long")) == expected


def test_split_trims_spaces_and_drops_empty_items_but_preserves_tabs(spark):
    items = evaluate(
        spark, text.split_comma_separated(col("cell")), cell=(" a ,, \tb,a, ", "string")
    )
    assert items == ["a", "\tb", "a"]


@pytest.mark.parametrize(
    ("cell", "strict", "relaxed"),
    [
        ("Ab", "exact", "exact"),
        (" aB ", "other", "exact"),
        ("xAb", "inside", "inside"),
        ("Éx", "other", "other"),
        ("éx", "start", "start"),
        (None, "start", "start"),
    ],
)
def test_first_matching_rule_applies_and_relaxed_mode_folds_only_ascii_case(
    spark, cell, strict, relaxed
):
    rules = RuleSet(
        (
            Rule("exact", "cell", equals=("Ab",)),
            Rule("inside", "cell", contains=("Ab",)),
            Rule("start", "cell", starts_with=("é",), or_null=True),
        ),
        default="other",
    )
    labels = array(rules.label(), rules.label(relaxed=True))
    assert evaluate(spark, labels, cell=(cell, "string")) == [strict, relaxed]
