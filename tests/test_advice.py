"""Tests for the serving rules, using tiny models whose predictions can be computed by hand."""

import numpy as np
import pytest

from paylens.domain import SKILLS
from paylens.models.release import Metadata, Release
from paylens.models.trees import Ensemble, SplitCondition
from paylens.operators import advice
from paylens.operators.features import FEATURE_COLUMNS
from paylens.operators.forms import validate_forms
from paylens.sources.catalog import SCHEMAS
from tests.support import assert_same_rows, column, collect_as_dict, table

MAE = 200_000.0


def make_release(intercept, *trees):
    """Build a release from one (split features, leaf values) pair per tree, splitting at 0.5."""
    features = sorted({name for names, _ in trees for name in names})
    ensemble = Ensemble(
        float(intercept),
        [SplitCondition(name, 0.5) for name in features],
        [np.array([features.index(name) for name in names]) for names, _ in trees],
        [np.array(leaves, float) for _, leaves in trees],
    )
    options = ["Data Scientist", "QA Engineer"], ["Bangalore", "Pune"], ["Bachelor's"]
    metadata = Metadata(
        1, "tiny", intercept, 3.0, MAE, 0.5, FEATURE_COLUMNS, SKILLS, *options
    )
    return Release(metadata, ensemble, range(len(trees)))


def make_skill_bonus_trees(**bonuses):
    return [([f"skill={skill}"], [0, bonus]) for skill, bonus in bonuses.items()]


@pytest.fixture
def beginner(spark):
    return table(
        spark, SCHEMAS["profiles"], [(1, "QA Engineer", 0.0, "Bachelor's", "Pune", [])]
    )


@pytest.mark.parametrize(
    ("form", "problems"),
    [
        ((None, float("nan"), None, None, None), []),
        (("QA Engineer", 20.0, "Bachelor's", "Pune", ["Go", "Go"]), []),
        ((None, 20.5, None, None, ["Rust"]), ["experience_years", "skills"]),
        ((None, 3.25, None, None, [None]), ["experience_years", "skills"]),
        (
            ("qa engineer", 0.5, "", "Pune ", []),
            ["job_title", "education_level", "location"],
        ),
    ],
)
def test_forms_are_validated_after_applying_defaults(spark, form, problems):
    result = validate_forms(
        table(spark, SCHEMAS["profiles"], [(1, *form)]), make_release(0).metadata
    )
    assert result.select("is_valid", "problems").collect() == [(not problems, problems)]


def test_salary_floor_applies_to_predictions_and_both_gain_terms_but_not_range(
    beginner,
):
    release = make_release(250_000, *make_skill_bonus_trees(Go=40_000, AWS=60_000))
    scored_df = advice.score(beginner, release).select(
        "prediction_inr", "low_inr", "floored"
    )
    assert scored_df.collect() == [(300_000, 100_000, True)]
    gains = collect_as_dict(advice.skill_gains(beginner, release), "skill", "gain_inr")
    assert (gains["Go"], gains["AWS"]) == (0, 10_000)


def test_recommends_only_skills_with_gain_above_1000_inr(beginner):
    result = advice.advise(
        beginner, make_release(500_000, *make_skill_bonus_trees(Go=1_000, AWS=1_001))
    )
    assert column(result, "top_skills") == [["AWS"]]


def test_gain_ties_are_broken_by_form_skill_order(beginner):
    release = make_release(
        500_000, *make_skill_bonus_trees(Agile=5_000, Go=5_000, AWS=5_000, Java=5_000)
    )
    assert column(advice.advise(beginner, release), "top_skills") == [
        ["Java", "Go", "AWS"]
    ]


def test_learning_path_finds_skill_whose_gain_depends_on_another(beginner):
    interaction = (["skill=Docker", "skill=Kubernetes"], [0, 2_000, 0, 92_000])
    path_df = advice.learning_paths(
        beginner, make_release(500_000, interaction), "profile_id"
    )
    expected = [
        (1, 1, "Docker", 2_000.0, 502_000.0),
        (1, 2, "Kubernetes", 90_000.0, 592_000.0),
    ]
    assert_same_rows(path_df, expected)


def test_career_move_replaces_current_category(beginner):
    city_trees = (["location=Pune"], [0, 10_000]), (["location=Bangalore"], [0, 70_000])
    moves = advice.career_moves(
        beginner, make_release(500_000, *city_trees), "profile_id"
    )
    assert collect_as_dict(moves, "class_name", "change_inr") == {
        "Data Scientist": 0,
        "Bangalore": 60_000,
    }


def test_supports_trees_with_different_split_per_node(beginner):
    tree = (
        ["experience_years", "location=Pune", "location=Bangalore"],
        [0, 1e5, 2e5, 3e5],
    )
    result = advice.advise(beginner, make_release(500_000, tree))
    assert column(result, "curve_lpa") == [[7.0] + [6.0] * 20]
