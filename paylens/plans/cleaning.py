"""Queries that profile the raw reports, clean them and audit the cleaning."""

from pyspark.sql import DataFrame, SparkSession

from paylens.domain import CATEGORICAL_COLUMNS
from paylens.execution import run_concurrently
from paylens.jobs.clean_table import CleanTable
from paylens.jobs.submissions import merge_submissions
from paylens.operators import categories, profiling
from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import (
    FillValues,
    fill_missing_values,
    count_missing_by_stage,
)
from paylens.plans.inputs import (
    load_class_rules,
    load_current_reports,
    load_fills_and_rules,
    load_raw_reports,
)
from paylens.sources.catalog import read_table
from paylens.sources.folders import new_run_folder
from paylens.sources.tables import SnapshotTable


def preview_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw reports with the lowest row IDs."""
    return profiling.preview(load_raw_reports(spark, data_dir), "row_id")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and each column's type, present count and missing count."""
    return profiling.column_summary(load_raw_reports(spark, data_dir).drop("row_id"))


def missing_values_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values per column before and after each cleaning stage."""
    reports = load_raw_reports(spark, data_dir)
    return count_missing_by_stage(reports, FillValues.fit(reports))


def imputation_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute imputation values: the median experience and the most frequent raw degree and city.

    They are written to a snapshot table at ``out_dir`` for use with ``FillValues.from_table``.
    """
    output_table = SnapshotTable(spark, out_dir or new_run_folder(spark, "fill-values"))
    return output_table.write(
        FillValues.fit(load_raw_reports(spark, data_dir)).to_table(spark)
    )


def clean_salary_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the clean table: labelled reports with imputed values and standardized categories."""
    table = CleanTable(spark, out_dir or new_run_folder(spark, "clean"))
    return table.build(
        load_raw_reports(spark, data_dir), load_class_rules(spark, data_dir)
    )


def _load_texts_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleSet]:
    fill_values, rules = load_fills_and_rules(spark, data_dir, *CATEGORICAL_COLUMNS)
    return (
        fill_missing_values(
            load_raw_reports(spark, data_dir, *CATEGORICAL_COLUMNS), fill_values
        ),
        rules,
    )


def spelling_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a title, city or degree to its class and the rule that assigned it."""
    return categories.spelling_map(*_load_texts_and_rules(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches, applies, is overridden, or applies on a partial word."""
    return categories.rule_coverage(*_load_texts_and_rules(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean reports per title, city and degree, and how many fell back to the default."""
    return categories.class_counts(*_load_texts_and_rules(spark, data_dir))


def merge_salary_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert submissions into a stored copy of the raw table, keeping each row's latest version."""
    submissions = read_table(spark, data_dir, "salary_submissions")
    reports = load_raw_reports(spark, data_dir)
    out_dir = out_dir or new_run_folder(spark, "merge")
    return merge_submissions(reports, submissions, out_dir).drop("submitted_at")


def refresh_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the submissions to the clean table and return the changed rows."""
    table = CleanTable(spark, new_run_folder(spark, "clean"))
    rules = load_class_rules(spark, data_dir)
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: load_current_reports(spark, data_dir),
            lambda: table.build(load_raw_reports(spark, data_dir), rules),
        ],
    )
    return table.refresh(merged_df, read_table(spark, data_dir, "salary_submissions"))
