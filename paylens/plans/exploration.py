"""Queries that compute the data for the salary charts."""

from pyspark.sql import DataFrame, SparkSession

from paylens.domain import CATEGORICAL_COLUMNS, EXPERIENCE, SALARY
from paylens.execution import materialize_table
from paylens.jobs.explore import explore, build_overview
from paylens.operators import charts
from paylens.operators.tokens import frequent_tokens
from paylens.plans.inputs import (
    load_class_rules,
    load_clean_reports,
    extract_csv_files,
    load_imputed_reports,
    load_raw_reports,
    load_skill_texts,
    load_titles_and_skills,
)
from paylens.sources.folders import new_run_folder


def explore_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the CSV files and return its six charts' data in long format."""
    csv_dir = extract_csv_files(spark, data_dir)
    out_dir = new_run_folder(spark, "explore")
    return build_overview(
        explore(
            spark, csv_dir, out_dir, load_class_rules(spark, data_dir), by_header=False
        )
    )


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salaries in 30 equal-width bins."""
    return charts.salary_histogram(load_raw_reports(spark, data_dir))


def salary_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate that overlays the salary histogram."""
    return charts.salary_density(load_raw_reports(spark, data_dir))


def experience_salary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per experience and salary grid cell, so the scatter plot scales to any size."""
    return charts.experience_scatter(load_imputed_reports(spark, data_dir, EXPERIENCE))


def experience_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the least-squares line of salary against experience at 100 points."""
    return charts.experience_trend(load_imputed_reports(spark, data_dir, EXPERIENCE))


def experience_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% bootstrap confidence band around the trend line."""
    return charts.experience_trend_band(
        load_imputed_reports(spark, data_dir, EXPERIENCE)
    )


def _build_salary_boxes(spark: SparkSession, data_dir: str) -> charts.SalaryBoxes:
    """Materialize the cleaned box-plot columns once, since exact quartiles need several scans."""
    clean_df = load_clean_reports(spark, data_dir, *CATEGORICAL_COLUMNS).select(
        "row_id", *CATEGORICAL_COLUMNS, SALARY
    )
    return charts.SalaryBoxes(materialize_table(clean_df, "classed-salaries"))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary box-plot statistics for each title, city and degree."""
    return _build_salary_boxes(spark, data_dir).boxes()


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a salary outside the whiskers for their title, city or degree."""
    return _build_salary_boxes(spark, data_dir).outliers()


def mean_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean salary after cleaning."""
    return charts.city_means(load_clean_reports(spark, data_dir, "location"))


def skill_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each skill, with no minimum frequency."""
    return charts.skill_counts(load_skill_texts(spark, data_dir))


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per title, city and degree in a single scan."""
    return charts.approx_quartiles(
        load_clean_reports(spark, data_dir, *CATEGORICAL_COLUMNS)
    )


def approx_density_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary density curve for each job title from binned salaries."""
    return charts.density_by_class(load_titles_and_skills(spark, data_dir), "job_title")


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skills with at least 0.1% of all mentions, without counting the long tail."""
    return frequent_tokens(load_skill_texts(spark, data_dir), "skills", one_in=1_000)
