"""Observed salary premiums by role, city, degree and skill among comparable peers.

A peer group shares a job title and whole years of experience. Each comparison aggregates reports
to counts and sums per peer group in a single scan, then works on that small summary table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.domain import AI_TITLES, BASE_DEGREE, EXPERIENCE, SALARY, SKILL_FLAGS
from paylens.execution import (
    join_group_summary,
    create_local_table,
    materialize_lookup_table,
)
from paylens.functions.numbers import to_lpa
from paylens.functions.sql import quote_identifier, text_literal
from paylens.operators.quantiles import (
    MEDIAN,
    exact_quantiles,
    interpolate_quantiles,
    with_cumulative_weight,
)

PEER_GROUP_KEYS = ("job_title", "whole_years")


def _with_whole_years(df: DataFrame) -> DataFrame:
    return df.withColumn("whole_years", F.floor(EXPERIENCE))


def _aggregate_by_peer_group(clean_df: DataFrame, column: str) -> DataFrame:
    aggregates = F.count("*").alias("row_count"), F.sum(SALARY).alias("pay")
    return (
        _with_whole_years(clean_df).groupBy(*PEER_GROUP_KEYS, column).agg(*aggregates)
    )


def role_premium(
    clean_df: DataFrame, ai_titles: Sequence[str] = AI_TITLES
) -> DataFrame:
    """Compare the mean salary of AI roles with that of all other roles, by years of experience."""
    is_ai = F.col("job_title").isin(*ai_titles)
    return (
        _with_whole_years(clean_df)
        .withColumn("is_ai", is_ai)
        .groupBy("whole_years")
        .agg(
            F.expr("count_if(is_ai) AS ai_rows"),
            F.expr("count_if(NOT is_ai) AS other_rows"),
            to_lpa(F.expr(f"avg({SALARY}) FILTER (WHERE is_ai)")).alias("ai_mean_lpa"),
            to_lpa(F.expr(f"avg({SALARY}) FILTER (WHERE NOT is_ai)")).alias(
                "other_mean_lpa"
            ),
        )
        .withColumn("premium_ratio", F.try_divide("ai_mean_lpa", "other_mean_lpa"))
    )


def pay_curve(clean_df: DataFrame) -> DataFrame:
    """Compute mean and median pay per peer group, and annual growth since the last year with data."""
    title_window = Window.partitionBy("job_title").orderBy("whole_years")
    mean_diff = F.col("mean") - F.lag("mean").over(title_window)
    years_diff = F.col("whole_years").cast("double") - F.lag("whole_years").over(
        title_window
    )
    return exact_quantiles(
        _with_whole_years(clean_df), PEER_GROUP_KEYS, SALARY, MEDIAN
    ).select(
        *PEER_GROUP_KEYS,
        "row_count",
        to_lpa("mean").alias("mean_lpa"),
        to_lpa("median").alias("median_lpa"),
        to_lpa(F.try_divide(mean_diff, years_diff)).alias("growth_lpa"),
    )


def city_index(clean_df: DataFrame) -> DataFrame:
    """Index each city's pay against the overall mean (raw) and peer group means (adjusted)."""
    peer_window = Window.partitionBy(*PEER_GROUP_KEYS)
    global_window = Window.partitionBy()
    peer_mean = F.sum("pay").over(peer_window) / F.sum("row_count").over(peer_window)
    overall_mean = F.sum("pay").over(global_window) / F.sum("row_count").over(
        global_window
    )
    return (
        _aggregate_by_peer_group(clean_df, "location")
        .withColumn("expected_pay", F.col("row_count") * peer_mean)
        .groupBy("location")
        .agg(
            *[F.sum(name).alias(name) for name in ("row_count", "pay", "expected_pay")]
        )
        .select(
            "location",
            "row_count",
            F.try_divide(F.expr("100 * pay / row_count"), overall_mean).alias(
                "raw_index"
            ),
            F.expr("try_divide(100 * pay, expected_pay) AS adjusted_index"),
        )
    )


def degree_premium(clean_df: DataFrame, base_degree: str = BASE_DEGREE) -> DataFrame:
    """Compute each degree's salary premium over peers with the base degree, per job title."""
    peer_window = Window.partitionBy(*PEER_GROUP_KEYS)
    is_base = F.col("education_level") == base_degree
    base_pay, base_count = (
        F.sum(F.when(is_base, F.col(c))) for c in ("pay", "row_count")
    )
    compared_rows = F.expr("sum(if(baseline IS NULL, 0, row_count))")
    premium = F.try_divide(F.expr("sum(pay - row_count * baseline)"), compared_rows)
    return (
        _aggregate_by_peer_group(clean_df, "education_level")
        .withColumn(
            "baseline", base_pay.over(peer_window) / base_count.over(peer_window)
        )
        .groupBy("job_title", "education_level")
        .agg(
            F.sum("row_count").alias("row_count"),
            to_lpa(F.expr("sum(pay) / sum(row_count)")).alias("mean_lpa"),
            compared_rows.alias("compared_rows"),
            F.when(~is_base, to_lpa(premium)).alias("premium_lpa"),
        )
    )


def skill_premium(
    features_df: DataFrame, flags: Mapping[str, str] = SKILL_FLAGS
) -> DataFrame:
    """Compute mean pay with and without each skill, and its peer premium weighted by holder count."""
    skills_df = create_local_table(
        features_df.sparkSession, [{"skill": name} for name in flags], "skill string"
    )
    skill_structs_sql = ", ".join(
        f"struct({text_literal(skill)} AS skill, sum({quote_identifier(flag)}) AS holders,"
        f" sum({quote_identifier(flag)} * {SALARY}) AS holder_pay)"
        for skill, flag in flags.items()
    )
    return (
        _with_whole_years(features_df)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(SALARY).alias("pay"),
            F.expr(f"array({skill_structs_sql}) AS skills"),
        )
        .selectExpr("row_count", "pay", "inline(skills)")
        .selectExpr(
            "*", "row_count - holders AS others", "pay - holder_pay AS other_pay"
        )
        .selectExpr(
            "*",
            "try_divide(holder_pay, holders) - try_divide(other_pay, others) AS gap",
        )
        .unionByName(skills_df, allowMissingColumns=True)
        .groupBy("skill")
        .agg(
            F.expr("coalesce(sum(holders), 0) AS holder_rows"),
            F.expr("try_divide(sum(holder_pay), sum(holders)) AS mean_with"),
            F.expr("try_divide(sum(other_pay), sum(others)) AS mean_without"),
            F.expr(
                "sum(holders * gap) / sum(if(gap IS NULL, NULL, holders)) AS peer_premium"
            ),
        )
        .select(
            "skill",
            "holder_rows",
            *[
                to_lpa(c).alias(f"{c}_lpa")
                for c in ("mean_with", "mean_without", "peer_premium")
            ],
        )
    )


def compute_peer_percentiles(scored_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Compute the percentile rank of each ``prediction_inr`` among peer salaries in the same city.

    Profiles are unioned with the distinct salaries as zero-weight rows, so a cumulative sum gives
    the number of salaries below each prediction. This avoids joining profiles to individual peers.
    """
    group_cols = [*PEER_GROUP_KEYS, "location"]
    salaries_df = (
        _with_whole_years(clean_df)
        .groupBy(*group_cols, F.col(SALARY).alias("amount"))
        .agg(F.count("*").alias("weight"))
    )
    profiles_df = _with_whole_years(scored_df).selectExpr(
        *group_cols, "prediction_inr AS amount", "0L AS weight", "profile_id"
    )
    ranked_df = with_cumulative_weight(
        profiles_df.unionByName(salaries_df, allowMissingColumns=True),
        by=group_cols,
        order=["amount", "weight", "profile_id"],
    )
    medians_df = interpolate_quantiles(ranked_df, group_cols, "amount", MEDIAN).drop(
        "row_count"
    )
    return join_group_summary(
        ranked_df.filter("weight = 0"), materialize_lookup_table(medians_df), group_cols
    ).selectExpr(
        "profile_id",
        "amount AS prediction_inr",
        "row_count AS peer_rows",
        "median AS peer_median_inr",
        "try_divide(below, row_count) AS share_below",
    )
