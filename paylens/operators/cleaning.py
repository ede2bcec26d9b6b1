"""Salary report cleaning: drop unlabelled rows, impute missing values and assign classes.

Each step uses only the report columns present in its input, so selecting fewer columns up front
reduces both the data scanned and the statistics fitted.
"""

from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.domain import DEFAULT_SKILLS_TEXT, EXPERIENCE, REPORT_COLUMNS, SALARY
from paylens.execution import collect_bounded, create_local_table
from paylens.functions.numbers import is_finite, to_lpa
from paylens.operators.categories import RuleSet, classify
from paylens.operators.imputation import (
    drop_missing,
    build_imputed_columns,
    fit_statistics,
    impute,
)
from paylens.operators.profiling import null_counts_by_stage, normalize_missing_values


@dataclass(frozen=True)
class FillValues:
    """Imputation values, fitted once and applied consistently to later batches and streams."""

    SCHEMA = (
        "labelled_rows bigint, median_experience double, education_mode string, "
        "education_mode_rows bigint, location_mode string, location_mode_rows bigint"
    )

    labelled_rows: int = 0
    median_experience: float | None = None
    education_mode: str | None = None
    education_mode_rows: int = 0
    location_mode: str | None = None
    location_mode_rows: int = 0

    @classmethod
    def fit(cls, reports: DataFrame) -> Self:
        """Fit on the raw labelled reports, before spelling variants are standardised."""
        stats = fit_statistics(
            labelled(reports),
            medians=[name for name in [EXPERIENCE] if name in reports.columns],
            modes=[
                name
                for name in ["education_level", "location"]
                if name in reports.columns
            ],
        )
        return cls(
            labelled_rows=stats.row_count,
            median_experience=stats.values.get(EXPERIENCE),
            education_mode=stats.values.get("education_level"),
            education_mode_rows=stats.mode_rows.get("education_level", 0),
            location_mode=stats.values.get("location"),
            location_mode_rows=stats.mode_rows.get("location", 0),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load fill values from the single-row DataFrame produced by :meth:`to_table`."""
        (row,) = collect_bounded(df, 1, "rows of fill values")
        return cls(**row.asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fill values as a single-row DataFrame."""
        return create_local_table(spark, [asdict(self)], self.SCHEMA)

    def by_column(self) -> dict[str, Any]:
        """Return the fill value for each imputed column. Job title is not imputed."""
        return {
            EXPERIENCE: self.median_experience,
            "education_level": self.education_mode,
            "location": self.location_mode,
            "skills": DEFAULT_SKILLS_TEXT,
        }


def labelled(reports: DataFrame) -> DataFrame:
    """Return the reports that have a finite salary."""
    return drop_missing(reports, [SALARY])


def fill_missing_values(reports: DataFrame, fill_values: FillValues) -> DataFrame:
    """Return imputed labelled reports with ``salary_lpa`` added and free text left unclassified."""
    return impute(labelled(reports), fill_values.by_column()).withColumn(
        "salary_lpa", to_lpa(SALARY)
    )


def clean(reports: DataFrame, fill_values: FillValues, rules: RuleSet) -> DataFrame:
    """Apply all cleaning steps. This is one filter and one projection, so it supports streaming."""
    return classify(fill_missing_values(reports, fill_values), rules)


def count_missing_by_stage(reports: DataFrame, fill_values: FillValues) -> DataFrame:
    """Count rows and missing values per column in the raw, labelled and imputed data."""
    reports = reports.select(*REPORT_COLUMNS)
    normalized_cols = normalize_missing_values(reports)
    stages = {
        "raw": (F.lit(True), normalized_cols),
        "labelled": (is_finite(SALARY), normalized_cols),
        "filled": (
            is_finite(SALARY),
            build_imputed_columns(reports, fill_values.by_column()),
        ),
    }
    return null_counts_by_stage(reports, stages)
