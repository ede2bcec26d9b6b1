"""Salary predictions, what-if analysis and recommendations for valid forms.

All scenarios for a form are scored together and stored as arrays in its row, so these operations
need no shuffle and support streaming. All reported predictions are clipped to the salary floor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.domain import (
    NUM_RECOMMENDED_SKILLS,
    EXPERIENCE,
    MAX_FORM_YEARS,
    MIN_GAIN_INR,
    SALARY_FLOOR_INR,
)
from paylens.functions.numbers import to_lpa
from paylens.functions.sql import string_array_literal
from paylens.models import scoring
from paylens.models.release import Release
from paylens.models.trees import Scenario
from paylens.operators.features import FORM_FEATURES, indicator_name

CURVE_YEARS = range(MAX_FORM_YEARS + 1)


def floored(raw_prediction: Column | str) -> Column:
    """Clip a prediction to at least the salary floor."""
    return F.greatest(raw_prediction, F.lit(SALARY_FLOOR_INR))


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.expr(string_array_literal(values))


def _with_prediction_range(scored_df: DataFrame, release: Release) -> DataFrame:
    prediction = floored("raw_inr")
    columns = {
        "prediction_inr": prediction,
        "low_inr": prediction - release.metadata.mae,
        "high_inr": prediction + release.metadata.mae,
        "floored": F.col("raw_inr") < SALARY_FLOOR_INR,
    }
    return scored_df.withColumns(columns).drop("raw_inr")


def score(forms: DataFrame, release: Release) -> DataFrame:
    """Add ``prediction_inr``, a ``floored`` flag and bounds of plus or minus one MAE."""
    raw_prediction = scoring.prediction(release.predictor, FORM_FEATURES)
    return _with_prediction_range(forms.withColumn("raw_inr", raw_prediction), release)


def _score_scenarios(
    forms: DataFrame, release: Release, **scenario_groups: Sequence[Scenario]
) -> DataFrame:
    """Like :func:`score`, with a column of raw predictions for each named list of scenarios."""
    scenarios = [scenario for group in scenario_groups.values() for scenario in group]
    columns = {"raw_inr": F.get("outcomes", 0)}
    start = 2
    for name, group in scenario_groups.items():
        columns[name] = F.slice("outcomes", start, len(group))
        start += len(group)
    predictions = scoring.what_if(release.predictor, FORM_FEATURES, scenarios)
    scored_df = (
        forms.withColumn("outcomes", predictions).withColumns(columns).drop("outcomes")
    )
    return _with_prediction_range(scored_df, release)


def _build_experience_scenarios() -> list[Scenario]:
    return [{EXPERIENCE: float(years)} for years in CURVE_YEARS]


def _build_skill_scenarios(release: Release) -> list[Scenario]:
    return [
        {indicator_name("skill", skill): 1.0} for skill in release.metadata.all_skills
    ]


def _with_best_skills(scored_df: DataFrame) -> DataFrame:
    """Add ``best``, the top ``(loss, skill_at)`` structs from ``with_skill`` by descending gain.

    Skills already on the form have zero gain, so they are never included.
    """
    candidates = F.transform(
        "with_skill",
        lambda raw, idx: F.struct(
            (F.col("prediction_inr") - floored(raw)).alias("loss"),
            idx.alias("skill_at"),
        ),
    )
    eligible = F.filter(candidates, lambda candidate: candidate.loss < -MIN_GAIN_INR)
    return scored_df.withColumn(
        "best", F.slice(F.sort_array(eligible), 1, NUM_RECOMMENDED_SKILLS)
    )


def _with_top_skills(scored_df: DataFrame, release: Release) -> DataFrame:
    skills = _string_array_literal(release.metadata.all_skills)
    columns = {
        "top_skills": F.transform(
            "best", lambda candidate: F.get(skills, candidate.skill_at)
        ),
        "top_gains_inr": F.transform("best", lambda candidate: -candidate.loss),
    }
    return _with_best_skills(scored_df).withColumns(columns).drop("best", "with_skill")


def recommend_skills(forms: DataFrame, release: Release) -> DataFrame:
    """Like :func:`score`, with ``top_skills`` and ``top_gains_inr``; ties keep the form's order."""
    scored_df = _score_scenarios(
        forms, release, with_skill=_build_skill_scenarios(release)
    )
    return _with_top_skills(scored_df, release)


def advise(forms: DataFrame, release: Release) -> DataFrame:
    """Like :func:`recommend_skills`, with ``model_id``, ``curve_lpa`` and ``has_all_skills``."""
    scored_df = _score_scenarios(
        forms,
        release,
        by_year=_build_experience_scenarios(),
        with_skill=_build_skill_scenarios(release),
    )
    missing_skills = F.array_except(
        _string_array_literal(release.metadata.all_skills), "skills"
    )
    columns = {
        "model_id": F.lit(release.metadata.model_id).cast("bigint"),
        "curve_lpa": F.transform("by_year", lambda raw: to_lpa(floored(raw))),
        "has_all_skills": F.size(missing_skills) == 0,
    }
    return _with_top_skills(scored_df, release).withColumns(columns).drop("by_year")


def experience_curves(forms: DataFrame, release: Release, key: str) -> DataFrame:
    """Predict salary per form and whole year of experience, holding other fields constant."""
    return (
        _score_scenarios(forms, release, by_year=_build_experience_scenarios())
        .select(key, F.posexplode_outer("by_year").alias("whole_years", "raw"))
        .select(key, "whole_years", to_lpa(floored("raw")).alias("prediction_lpa"))
    )


def skill_gains(
    forms: DataFrame, release: Release, *passthrough_cols: str
) -> DataFrame:
    """Return one row per form and missing skill, with the gain from adding only that skill.

    ``rank_no`` is the skill's recommendation rank for the form, or null if it is not recommended.
    """
    scored_df = _score_scenarios(
        forms, release, with_skill=_build_skill_scenarios(release)
    )
    gain = floored("raw") - F.col("prediction_inr")
    return (
        _with_best_skills(scored_df)
        .select("*", F.posexplode_outer("with_skill").alias("skill_at", "raw"))
        .withColumn(
            "skill",
            F.get(_string_array_literal(release.metadata.all_skills), "skill_at"),
        )
        .filter("NOT array_contains(skills, skill)")
        .select(
            *passthrough_cols,
            "skill",
            F.expr("skill_at + 1 AS skill_no"),
            floored("raw").alias("new_prediction_inr"),
            gain.alias("gain_inr"),
            (gain > MIN_GAIN_INR).alias("worthwhile"),
            F.expr(
                "nullif(int(array_position(best.skill_at, skill_at)), 0) AS rank_no"
            ),
        )
    )


def summarize_skill_gains(gains_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate mean gain, profile counts and recommendation counts by group and skill."""
    return gains_df.groupBy(group_col, "skill").agg(
        F.expr("count(*) AS lacking_profiles"),
        F.expr("avg(gain_inr) AS mean_gain_inr"),
        F.expr("count_if(worthwhile) AS worthwhile_profiles"),
        F.expr("count(rank_no) AS advised_profiles"),
        F.expr("count_if(rank_no = 1) AS first_choice_profiles"),
    )


def learning_paths(forms: DataFrame, release: Release, key: str) -> DataFrame:
    """Greedily add each form's best next skill, returning one row per step.

    A path ends when no remaining skill clears the ``MIN_GAIN_INR`` threshold.
    """
    skills = release.metadata.all_skills
    skill_features = [indicator_name("skill", skill) for skill in skills]
    steps_df = scoring.greedy_steps(
        forms,
        key,
        release.predictor,
        FORM_FEATURES,
        skill_features,
        SALARY_FLOOR_INR,
        MIN_GAIN_INR,
    )
    return steps_df.select(
        key,
        "step_no",
        F.get(_string_array_literal(skills), "choice_no").alias("skill"),
        F.col("gain").alias("gain_inr"),
        F.col("prediction").alias("prediction_inr"),
    )


def career_moves(forms: DataFrame, release: Release, key: str) -> DataFrame:
    """Score each form with every alternative title, city or degree, one field at a time."""
    options = release.metadata.class_options
    moves = [
        (column, class_name) for column in options for class_name in options[column]
    ]
    scenarios = [
        {
            feature: float(feature == indicator_name(column, class_name))
            for feature in release.predictor.features
            if feature.startswith(indicator_name(column, ""))
        }
        for column, class_name in moves
    ]
    current_class_cases = " ".join(
        f"WHEN '{column}' THEN {column}" for column in options
    )
    return (
        _score_scenarios(forms, release, moved=scenarios)
        .select("*", F.posexplode_outer("moved").alias("move_at", "raw"))
        .withColumn(
            "column_name",
            F.get(_string_array_literal([column for column, _ in moves]), "move_at"),
        )
        .withColumn(
            "class_name",
            F.get(_string_array_literal([name for _, name in moves]), "move_at"),
        )
        .filter(f"class_name != CASE column_name {current_class_cases} END")
        .select(
            key,
            "column_name",
            "class_name",
            floored("raw").alias("prediction_inr"),
            (floored("raw") - F.col("prediction_inr")).alias("change_inr"),
        )
    )
