"""Data for the salary charts. Salaries are computed in rupees and reported in LPA."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.domain import CATEGORICAL_COLUMNS, EXPERIENCE, INR_PER_LPA, SALARY
from paylens.functions.numbers import to_lpa
from paylens.operators import distributions, trends
from paylens.operators.profiling import unpivot_classes, ranked_means
from paylens.operators.quantiles import QUARTILES, approx_quantiles
from paylens.operators.tokens import token_counts

HISTOGRAM_BINS = 30
CLASS_KEY = ("column_name", "class_name")


def _to_lpa_columns(*columns: str) -> list[Column]:
    return [to_lpa(name).alias(f"{name}_lpa") for name in columns]


def salary_histogram(reports: DataFrame) -> DataFrame:
    """Count salaries in equal-width bins."""
    bins_df = distributions.histogram(reports, SALARY, HISTOGRAM_BINS, unit=INR_PER_LPA)
    return bins_df.withColumnsRenamed({"low": "low_lpa", "high": "high_lpa"})


def salary_density(reports: DataFrame) -> DataFrame:
    """Estimate the salary density curve, with scaled counts for overlaying on the histogram."""
    salaries_df = reports.select(to_lpa(SALARY).alias("salary_lpa"))
    return distributions.density_curve(salaries_df, "salary_lpa").selectExpr(
        "point_no",
        "position AS salary_lpa",
        "density",
        f"density * row_count * (high - low) / {HISTOGRAM_BINS} AS scaled_count",
    )


def density_by_class(clean: DataFrame, column: str) -> DataFrame:
    """Estimate the salary density curve for each class from finely binned values."""
    curves_df = distributions.density_curve(
        clean, "salary_lpa", [column], bins_per_bandwidth=64
    )
    return curves_df.select(
        column, "point_no", F.col("position").alias("salary_lpa"), "density"
    )


def experience_scatter(clean: DataFrame) -> DataFrame:
    """Count reports in 2D bins of one year of experience by one LPA."""
    axes = {"whole_years": EXPERIENCE, "whole_lpa": "salary_lpa"}
    return distributions.scatter_cells(clean, axes)


def experience_trend(clean: DataFrame) -> DataFrame:
    """Return points on the linear trend of salary against experience."""
    trend_df = trends.trend_line(clean, EXPERIENCE, "salary_lpa")
    return trend_df.toDF("point_no", EXPERIENCE, "fitted_lpa", "slope", "intercept")


def experience_trend_band(clean: DataFrame) -> DataFrame:
    """Return points on the trend line with its 95% confidence band."""
    band_df = trends.trend_band(clean, EXPERIENCE, "salary_lpa", key="row_id")
    return band_df.toDF("point_no", EXPERIENCE, "fitted_lpa", "low_lpa", "high_lpa")


def city_means(clean: DataFrame) -> DataFrame:
    """Rank cities by mean salary in ascending order."""
    return ranked_means(clean, "location", SALARY).select(
        "location", "row_count", *_to_lpa_columns("mean"), "rank_no"
    )


def skill_counts(clean: DataFrame) -> DataFrame:
    """Count the occurrences of each skill."""
    return token_counts(clean, "skills")


class SalaryBoxes:
    """Salary box plots per class of the given columns. Boxes and outliers use the same fences."""

    def __init__(self, clean: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS):
        self._rows = unpivot_classes(clean, columns, "row_id", SALARY)
        self._fences = distributions.box_fences(self._rows, CLASS_KEY, SALARY)

    def boxes(self) -> DataFrame:
        """Return the quartiles, whiskers and outlier count for each class."""
        return distributions.box_stats(
            self._rows, CLASS_KEY, SALARY, self._fences
        ).select(
            *CLASS_KEY,
            "row_count",
            *_to_lpa_columns(*QUARTILES, "whisker_low", "whisker_high"),
            "outlier_count",
        )

    def outliers(self) -> DataFrame:
        """Return one row per report and class in which that report is an outlier."""
        return distributions.box_outliers(
            self._rows, CLASS_KEY, SALARY, self._fences
        ).select(
            "column_name",
            "row_id",
            "class_name",
            to_lpa(SALARY).alias("salary_lpa"),
            "side",
            *_to_lpa_columns("fence"),
        )


def approx_quartiles(
    clean: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute approximate salary quartiles per class of the given columns in a single scan."""
    quartiles_df = approx_quantiles(
        unpivot_classes(clean, columns, SALARY), CLASS_KEY, SALARY, QUARTILES
    )
    return quartiles_df.select(*CLASS_KEY, "row_count", *_to_lpa_columns(*QUARTILES))
