import pytest

from paylens.domain import SKILL_FLAGS
from paylens.operators import features
from paylens.operators.encoding import Encoding
from paylens.operators.metrics import find_best_index, regression_metrics
from tests.support import assert_same_rows, table


def collect_active_flags(flags_df):
    return [
        {name for name, flag in row.asDict().items() if flag}
        for row in flags_df.collect()
    ]


def test_flags_match_substrings_in_text_and_exact_items_in_arrays(spark):
    text_df = table(spark, "skills string", ["JavaScript, Django, NoSQL", "", None])
    expected = [{"has_java", "has_javascript", "has_go", "has_sql"}, set(), set()]
    assert (
        collect_active_flags(features.substring_flags(text_df, "skills", SKILL_FLAGS))
        == expected
    )
    array_df = table(spark, "skills array<string>", [["JavaScript", "python", None]])
    flags_df = features.membership_flags(array_df, "skills", SKILL_FLAGS)
    assert collect_active_flags(flags_df) == [{"has_javascript"}]


def test_align_columns_uses_model_feature_order(spark):
    df = table(spark, "has_cpp int, id int, location string, spare int", [])
    assert features.align_columns(df, ["location", "C++"], "id").columns == [
        "id",
        "location",
        "has_cpp",
    ]
    with pytest.raises(ValueError, match="cannot be supplied: Rust"):
        features.align_columns(df, ["location", "Rust"])


def test_encoding_scales_by_population_stddev_and_ignores_unseen_classes(spark):
    schema = "x double, flat double, kind string, flag int"
    train_df = table(
        spark, schema, [(1.0, 0.1, "b", 0), (2.0, 0.1, "Z", 1), (3.0, 0.1, None, 0)]
    )
    spec = features.FeatureSpec(
        numbers=("x", "flat"), classes=("kind",), flags={"on": "flag"}
    )
    encoding = Encoding.fit(train_df, spec)
    assert encoding.feature_names == ["x", "flat", "kind=Z", "kind=b", "on"]
    assert Encoding.from_table(encoding.to_table(spark)) == encoding

    test_df = table(spark, schema, [(3.0, 0.1, "b", 1), (None, 1.1, "z", 0)])
    actual = test_df.select(encoding.unseen_classes(), encoding.features())
    assert_same_rows(
        actual, [(0, [1.5**0.5, 0.0, 0.0, 1.0, 1.0]), (1, [0.0, 1.0, 0.0, 0.0, 0.0])]
    )


def test_regression_metrics_with_varying_constant_and_single_labels(spark):
    groups = {
        "shifted": [(1, 2), (2, 3), (3, 4)],
        "constant, perfect": [(5, 5), (5, 5)],
        "constant, off": [(5, 3), (5, 3)],
        "single": [(5, 5)],
    }
    rows = [(g, float(y), float(p)) for g in groups for y, p in groups[g]]
    actual = regression_metrics(
        table(spark, "g string, y double, p double", rows), "y", "p", ["g"]
    )
    expected = [
        ("shifted", 3, -1.0, 1.0, 1.0, -0.5),
        ("constant, perfect", 2, 0.0, 0.0, 0.0, 1.0),
        ("constant, off", 2, 2.0, 2.0, 2.0, 0.0),
        ("single", 1, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(actual, expected)


def test_find_best_index_returns_first_on_tie():
    assert find_best_index([None, -3.0, 0.5, 0.5]) == 2
    assert find_best_index([None, -3.0]) == 1
    assert find_best_index([None, None]) == 0
