import math
import random
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from paylens.functions import numbers, sql, text, times
from tests.support import column, table


def evaluate(spark, data_type, values, expression):
    return column(
        table(spark, f"x {data_type}", values).select(expression.alias("y")), "y"
    )


@pytest.mark.parametrize(
    "value", ["", "it's", "back\\slash\\", "${env:HOME}", "a\nb", "🚀 \\u0041"]
)
def test_text_literal_round_trips_through_sql_parser(spark, value):
    assert evaluate(spark, "int", [0], F.expr(sql.text_literal(value))) == [value]


@pytest.mark.parametrize(
    "value", [0.1 + 0.2, -5e-324, 1e308, math.inf, -(2**63), 2**63 - 1]
)
def test_number_literal_is_exact(spark, value):
    assert evaluate(spark, "int", [0], F.expr(sql.number_literal(value))) == [value]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = range(0x1C, 0x20)
    spaces = [
        chr(c)
        for c in range(sys.maxunicode)
        if chr(c).isspace() and c not in separators
    ]
    padded = [f"{space} a{space}b\t{space}" for space in spaces]
    assert evaluate(spark, "string", padded, text.strip("x")) == [
        v.strip() for v in padded
    ]


def test_normalize_text_converts_null_to_nan_string(spark):
    actual = evaluate(
        spark, "string", [" AI  Éngineer\t", None, ""], text.normalize_text("x")
    )
    assert actual == ["ai  éngineer", "nan", ""]


def test_split_on_commas_keeps_empty_and_duplicate_tokens(spark):
    actual = evaluate(
        spark, "string", ["Go, go,,Go,", "", "a;b"], text.split_on_commas("x")
    )
    assert actual == [["Go", "go", "", "Go", ""], [""], ["a;b"]]


def test_split_on_commas_matches_python_split_and_strip(spark):
    rng = random.Random(0)
    alphabet = "a,,  \t\n\N{NO-BREAK SPACE}\N{EM SPACE}🚀"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(5_000)]
    texts.append("a" + " " * 300_000 + "b ,c")
    expected = [[token.strip() for token in value.split(",")] for value in texts]
    assert evaluate(spark, "string", texts, text.split_on_commas("x")) == expected
    assert evaluate(spark, "string", texts, text.strip("x")) == [
        value.strip() for value in texts
    ]


def test_finite_or_null(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf, -1e308]
    actual = evaluate(spark, "double", values, numbers.finite_or_null("x"))
    assert actual == [1.5, None, None, None, None, -1e308]


def test_bucket_index_counts_edges_at_or_below_value(spark):
    values = [None, 0.9, 1.0, 2.5, 3.0, 9.0]
    actual = evaluate(
        spark, "double", values, numbers.bucket_index("x", [1.0, 2.0, 3.0])
    )
    assert actual == [0, 0, 1, 2, 3, 3]


def test_magnitude_bucket_is_monotonic_over_double_range(spark):
    rng = random.Random(1)
    magnitudes = [
        5e-324,
        1.0,
        sys.float_info.max,
        *(2 ** rng.uniform(-999, 999) for _ in range(500)),
    ]
    values = sorted([0.0, -0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    buckets = evaluate(spark, "double", values, numbers.magnitude_bucket("x"))
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < numbers.MAX_MAGNITUDE_BUCKETS


def test_date_and_hour_truncate_in_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 500, tzinfo=UTC) for year in (1969, 2025)
    ]
    days = evaluate(spark, "timestamp", timestamps, times.utc_date("x"))
    assert days == [date(1969, 12, 31), date(2025, 12, 31)]
    hours = evaluate(spark, "timestamp", timestamps, times.utc_hour("x"))
    assert hours == [datetime(year, 12, 31, 23, tzinfo=UTC) for year in (1969, 2025)]
