"""Exploration job that computes salary chart data from raw CSV files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.execution import run_concurrently
from paylens.jobs.clean_table import CleanTable
from paylens.jobs.ingest import ingest_csv
from paylens.operators import charts
from paylens.operators.categories import RuleSet
from paylens.sources.tables import SnapshotTable

_PLAIN_CHARTS = {
    "histogram": charts.salary_histogram,
    "density": charts.salary_density,
    "scatter": charts.experience_scatter,
    "trend": charts.experience_trend,
    "trend_band": charts.experience_trend_band,
    "city_mean": charts.city_means,
    "skill_count": charts.skill_counts,
}
_BOX_CHARTS = {"title_box": "job_title", "education_box": "education_level"}

_BOX_MEASURES = (
    "q1_lpa median_lpa q3_lpa whisker_low_lpa whisker_high_lpa outlier_count".split()
)

# Maps each overview chart to its label expression and measure columns.
_OVERVIEW_SPECS = {
    "histogram": ("bin_no", ["low_lpa", "high_lpa", "row_count"]),
    "trend": ("'all'", ["slope", "intercept"]),
    "title_box": ("class_name", _BOX_MEASURES),
    "education_box": ("class_name", _BOX_MEASURES),
    "city_mean": ("location", ["mean_lpa"]),
    "skill_count": ("token", ["mentions"]),
}


def explore(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    rules: RuleSet,
    by_header: bool = True,
) -> dict[str, DataFrame]:
    """Load and clean a CSV folder, then write one table per chart, overwriting earlier output."""
    reports = ingest_csv(spark, csv_dir, out_dir, by_header).reports()
    return write_charts(
        CleanTable(spark, out_dir).build(reports, rules), f"{out_dir}/charts"
    )


def write_charts(clean_df: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Compute and write all chart tables concurrently, and return them keyed by name."""
    spark, chart_tables = clean_df.sparkSession, {}

    def write_chart(name: str, chart: DataFrame) -> None:
        chart_tables[name] = SnapshotTable(spark, f"{out_dir}/{name}").write(chart)

    def write_plain_chart(name: str) -> None:
        write_chart(name, _PLAIN_CHARTS[name](clean_df))

    def write_box_plots() -> None:
        plots = charts.SalaryBoxes(clean_df, list(_BOX_CHARTS.values()))
        tables = {"outliers": plots.outliers()}
        for name, column in _BOX_CHARTS.items():
            tables[name] = plots.boxes().filter(F.col("column_name") == column)
        run_concurrently(
            spark, [partial(write_chart, name, chart) for name, chart in tables.items()]
        )

    run_concurrently(
        spark,
        [write_box_plots, *(partial(write_plain_chart, n) for n in _PLAIN_CHARTS)],
    )
    return chart_tables


def build_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the six main charts into one long table of ``(chart, label, measure, amount)``."""
    unpivoted_dfs = [
        (tables[chart].filter("point_no = 0") if chart == "trend" else tables[chart])
        .selectExpr(
            f"'{chart}' AS chart",
            f"string({label}) AS label",
            *[f"double({measure}) AS {measure}" for measure in measures],
        )
        .unpivot(["chart", "label"], measures, "measure", "amount")
        for chart, (label, measures) in _OVERVIEW_SPECS.items()
    ]
    return reduce(DataFrame.union, unpivoted_dfs)
