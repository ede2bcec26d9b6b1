from math import inf, nan

import pytest

from paylens.operators import profiling
from paylens.operators.categories import Rule, RuleSet, classify, rule_coverage
from paylens.operators.changes import apply_changes, find_changes
from paylens.operators.cleaning import FillValues, clean
from paylens.operators.imputation import drop_missing, fit_statistics, impute
from paylens.plans.inputs import load_class_rules
from tests.support import assert_same_rows, column, table

RULES = RuleSet.standard()


def test_profiling_counts_nan_and_infinity_as_missing_but_not_empty_strings(spark):
    df = table(
        spark, "a string, b double", [("", nan), (None, inf), ("", 1.0), ("NA", None)]
    )
    assert_same_rows(profiling.shape(df), [(4, 2)])
    assert_same_rows(profiling.null_counts(df), [("a", 4, 1), ("b", 4, 3)])
    assert profiling.value_counts(df, "a").collect() == [("", 2), ("NA", 1)]
    assert_same_rows(drop_missing(df, ["a", "b"]), [("", 1.0)])


@pytest.mark.parametrize("max_tallied", [1_000, 4, 3, 0])
def test_median_and_mode_are_exact_above_and_below_size_threshold(spark, max_tallied):
    values = [(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a")]
    values += [(None, None), (nan, None), (inf, None)]
    df = table(spark, "x double, t string", values)
    stats = fit_statistics(df, ["x"], ["t"], max_tallied)
    assert (stats.row_count, stats.values, stats.mode_rows) == (
        7,
        {"x": 2.5, "t": "a"},
        {"t": 2},
    )
    assert fit_statistics(df, ["x"], [], max_tallied).row_count == 7
    assert column(impute(df, stats.values), "x") == [1.0, 2.0, 3.0, 10.0, 2.5, 2.5, 2.5]


def test_mode_is_computed_before_category_normalization(spark):
    cities = ["Pune", "pune", "PUNE", "Mumbai", "Mumbai", None]
    reports = table(
        spark, "location string, salary_inr double", [(city, 1.0) for city in cities]
    )
    assert (
        column(clean(reports, FillValues.fit(reports), RULES), "location")[-1]
        == "Mumbai"
    )


def test_fill_values_ignore_unlabelled_rows(spark):
    rows = [(1.0, 5.0), (3.0, 5.0), (99.0, None), (99.0, nan), (None, 5.0)]
    reports = table(spark, "experience_years double, salary_inr double", rows)
    fill_values = FillValues.fit(reports)
    assert column(clean(reports, fill_values, RULES), "experience_years") == [
        1.0,
        3.0,
        2.0,
    ]
    assert FillValues.from_table(fill_values.to_table(spark)) == fill_values


@pytest.mark.parametrize(
    ("name", "texts", "class_name"),
    [
        ("job_title", [" AI ENGINEER ", "HTML Engineer"], "Machine Learning Engineer"),
        ("job_title", ["NLP Data Scientist"], "Data Scientist"),
        ("job_title", ["Software Development Engineer"], "Product Manager"),
        (
            "job_title",
            [None, "Front End Developer", "Full-Stack Developer"],
            "Software Engineer",
        ),
        ("location", ["Noida, Delhi NCR", "New Delhi"], "Delhi NCR"),
        ("location", ["Bengaluru", "Bombay", ""], "Bangalore"),
        ("education_level", ["MSc", "M.S.", "PhD in Systems"], "Master's"),
        ("education_level", ["Ph.D", "M.Sc", "MBA", "mxtech"], "Bachelor's"),
    ],
)
def test_classify_uses_first_rule_with_literal_match(spark, name, texts, class_name):
    assert set(
        column(classify(table(spark, f"{name} string", texts), RULES), name)
    ) == {class_name}


def test_built_in_rules_match_configured_rules(spark, small_dir):
    def to_tuples(rule_set):
        return [
            (rule.column_name, rule.needle, rule.class_name) for rule in rule_set.rules
        ]

    assert to_tuples(load_class_rules(spark, small_dir)) == to_tuples(RULES)


def test_classify_handles_large_rule_sets(spark):
    rules = tuple(Rule(i, "team", f"<{i}>", f"Team {i}") for i in range(1_000))
    teams = spark.range(995, 1_001).selectExpr("concat('<999> <', id, '>') AS team")
    actual = column(classify(teams, RuleSet(rules, {"team": "Other"})), "team")
    assert actual == [f"Team {min(i, 999)}" for i in range(995, 1_001)]


def test_rule_coverage_distinguishes_whole_word_and_substring_matches(spark):
    rules = Rule(1, "t", "qa", "QA"), Rule(2, "t", "pm", "PM"), Rule(3, "t", "z", "Z")
    rule_set = RuleSet(rules, {"t": "Other"})
    titles = table(
        spark, "t string", ["Development", "PM development", "pm2", "QA PM", None]
    )
    expected = [
        (1, "t", "qa", 1, 1, 0, 0),
        (2, "t", "pm", 4, 3, 1, 1),
        (3, "t", "z", 0, 0, 0, 0),
    ]
    assert_same_rows(rule_coverage(titles, rule_set), expected)


def test_applying_changes_to_old_table_produces_new_table(spark):
    unchanged = [(1, "same"), (2, None)]
    old_df = table(
        spark, "id int, v string", [*unchanged, (3, "gone"), (4, "a"), (6, None)]
    )
    new_df = table(spark, "id int, v string", [*unchanged, (4, None), (5, None)])
    changes = find_changes(old_df, new_df, "id", ["v"])
    expected = [(3, "delete", "gone"), (6, "delete", None)]
    expected += [(4, "update", None), (5, "insert", None)]
    assert_same_rows(changes, expected)
    assert_same_rows(apply_changes(old_df, changes, "id"), new_df)
