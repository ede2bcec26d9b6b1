"""Queries that analyze reported salaries by role, experience, city, education and skill."""

from pyspark.sql import DataFrame, SparkSession

from paylens.domain import EXPERIENCE, SKILL_FLAGS
from paylens.execution import run_concurrently
from paylens.operators import premiums
from paylens.operators.features import substring_flags
from paylens.operators.tokens import top_tokens
from paylens.operators.trends import fit_lines
from paylens.plans.inputs import (
    load_clean_reports,
    load_scored_profiles,
    load_titles_and_skills,
)


def _load_reports_with_peer_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_clean_reports(spark, data_dir, "job_title", EXPERIENCE, *columns)


def ai_role_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary premium of AI/ML roles over other roles at the same experience level."""
    return premiums.role_premium(_load_reports_with_peer_columns(spark, data_dir))


def experience_pay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary levels and growth by year of experience for each job title."""
    return premiums.pay_curve(_load_reports_with_peer_columns(spark, data_dir))


def city_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each city's pay against the national mean, raw and adjusted for role and experience."""
    return premiums.city_index(
        _load_reports_with_peer_columns(spark, data_dir, "location")
    )


def education_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each degree's premium over a bachelor's by job title, controlling for experience."""
    return premiums.degree_premium(
        _load_reports_with_peer_columns(spark, data_dir, "education_level")
    )


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries with and without each skill, overall and within peer groups."""
    reports_df = _load_reports_with_peer_columns(spark, data_dir, "skills")
    return premiums.skill_premium(substring_flags(reports_df, "skills", SKILL_FLAGS))


def trend_by_title_and_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of salary on experience for each job title and city."""
    group_columns = ["job_title", "location"]
    trends_df = fit_lines(
        _load_reports_with_peer_columns(spark, data_dir, "location"),
        EXPERIENCE,
        "salary_lpa",
        group_columns,
    )
    return trends_df.select(*group_columns, "row_count", "slope", "intercept", "r2")


def top_skills_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent skills per job title, with the mean salary for each."""
    reports_df = load_titles_and_skills(spark, data_dir)
    return top_tokens(
        reports_df, "job_title", "skills", "salary_lpa", top=10
    ).selectExpr(
        "job_title", "rank_no", "token", "mentions", "row_count", "mean AS mean_lpa"
    )


def profile_peer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each profile's prediction among its peers' reported salaries."""
    scored_df, reports_df = run_concurrently(
        spark,
        [
            lambda: load_scored_profiles(spark, data_dir),
            lambda: _load_reports_with_peer_columns(spark, data_dir, "location"),
        ],
    )
    return premiums.compute_peer_percentiles(scored_df, reports_df)
