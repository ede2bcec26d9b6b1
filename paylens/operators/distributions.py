"""Aggregations for histograms, density curves, scatter plots and box plots."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.execution import join_group_summary, materialize_lookup_table
from paylens.functions.numbers import bucket_index, grid_point, is_finite
from paylens.functions.sql import quote_identifier, number_literal
from paylens.operators.quantiles import QUARTILES, exact_quantiles

# Kernels are truncated below this density, which is far too small to show up in a plot.
NEGLIGIBLE_DENSITY = 1e-24


def histogram(
    df: DataFrame, value_col: str, bins: int = 30, unit: int = 1
) -> DataFrame:
    """Count finite values in equal-width bins between the min and max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. ``low`` and
    ``high`` are expressed in multiples of ``unit``. If all values are equal, the range is one unit
    wide and centered on that value.
    """
    finite_df = df.filter(is_finite(value_col))
    min_value, max_value = finite_df.agg(F.min(value_col), F.max(value_col)).first()
    start, end = Fraction(min_value or 0), Fraction(max_value or 0)
    if start == end:
        start, end = start - Fraction(unit, 2), end + Fraction(unit, 2)
    edges = [start + (end - start) * i / bins for i in range(bins + 1)]

    bin_index = bucket_index(value_col, [_ceil_to_double(edge) for edge in edges[1:-1]])
    empty_bins_df = df.sparkSession.range(
        0 if min_value is None else bins, numPartitions=1
    )
    scaled_edges = F.lit([float(edge / unit) for edge in edges])
    return (
        finite_df.select(bin_index.alias("bin_no"), F.lit(1).alias("weight"))
        .union(empty_bins_df.selectExpr("int(id)", "0"))
        .groupBy("bin_no")
        .agg(
            F.get(scaled_edges, "bin_no").alias("low"),
            F.get(scaled_edges, F.expr("bin_no + 1")).alias("high"),
            F.sum("weight").alias("row_count"),
        )
    )


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double >= ``edge``, so rounding never moves a value to another bin."""
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)


def density_curve(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    num_points: int = 200,
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid over each group's range.

    The bandwidth follows Scott's rule. Each row is exploded only to the grid points within its
    kernel's cutoff radius, which shrinks as the row count grows. With ``bins_per_bandwidth``,
    values are first aggregated to bin means; 64 bins keep the curve within 0.2% of the exact one.

    Returns ``point_no``, ``position`` and ``density`` with the group's ``row_count``, ``low`` and
    ``high``. Groups with fewer than two distinct values are omitted.
    """
    values_df = df.filter(is_finite(value_col)).select(
        *group_cols, F.col(value_col).alias("value")
    )
    stats_df = materialize_lookup_table(
        values_df.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2) AS bandwidth"),
        )
        .filter("low < high")
    )
    samples_df = join_group_summary(values_df, stats_df, group_cols).withColumn(
        "weight", F.lit(1)
    )
    if bins_per_bandwidth:
        bin_index = F.expr(f"floor((value - low) / bandwidth * {bins_per_bandwidth})")
        samples_df = samples_df.groupBy(*stats_df.columns, bin_index).agg(
            F.expr("avg(value) AS value"), F.expr("count(*) AS weight")
        )

    peak = "1 / (bandwidth * sqrt(2 * pi()))"
    radius = f"bandwidth * sqrt(2 * ln(greatest({peak}, 1) / {number_literal(NEGLIGIBLE_DENSITY)}))"
    step = f"((high - low) / {num_points - 1})"
    position = grid_point("point_no", "low", "high", num_points)
    kernels_df = (
        samples_df.selectExpr(
            "*",
            f"greatest(int(floor((value - {radius} - low) / {step})), 0) AS first_point",
            f"least(int(ceil((value + {radius} - low) / {step})), {num_points - 1}) AS last_point",
        )
        .withColumn("point_no", F.explode(F.sequence("first_point", "last_point")))
        .withColumn("z", (position - F.col("value")) / F.col("bandwidth"))
        .select(*group_cols, "point_no", F.expr("weight * exp(-z * z / 2) AS mass"))
    )
    grid_df = stats_df.select(
        *group_cols, F.expr(f"explode(sequence(0, {num_points - 1}))"), F.lit(0.0)
    )
    mass_df = (
        kernels_df.union(grid_df)
        .groupBy(*group_cols, "point_no")
        .agg(F.sum("mass").alias("mass"))
    )
    return join_group_summary(mass_df, stats_df, group_cols).select(
        *group_cols,
        "point_no",
        position.alias("position"),
        F.expr(f"mass / row_count * {peak} AS density"),
        "row_count",
        "low",
        "high",
    )


def scatter_cells(df: DataFrame, axes: Mapping[str, str]) -> DataFrame:
    """Count points per unit grid cell; ``axes`` maps each output column to the column it floors."""
    cells = [F.floor(column).alias(name) for name, column in axes.items()]
    return df.groupBy(*cells).agg(F.count("*").alias("row_count"))


def box_fences(
    df: DataFrame, group_cols: Sequence[str], value_col: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute each group's exact quartiles and the fences ``iqr_factor`` IQRs beyond them."""
    margin = f"{number_literal(iqr_factor)} * (q3 - q1)"
    quartiles_df = exact_quantiles(df, group_cols, value_col, QUARTILES).drop("mean")
    return materialize_lookup_table(
        quartiles_df.selectExpr(
            "*", f"q1 - {margin} AS low_fence", f"q3 + {margin} AS high_fence"
        )
    )


def box_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, fences_df: DataFrame
) -> DataFrame:
    """Return each group's quartiles, whiskers (extremes within the fences) and outlier count."""
    quoted_col = quote_identifier(value_col)
    return (
        join_group_summary(df.filter(is_finite(value_col)), fences_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *[F.first(column).alias(column) for column in ("row_count", *QUARTILES)],
            F.expr(
                f"min(if({quoted_col} >= low_fence, least({quoted_col}, q1), q1)) AS whisker_low"
            ),
            F.expr(
                f"max(if({quoted_col} <= high_fence, greatest({quoted_col}, q3), q3)) AS whisker_high"
            ),
            F.expr(
                f"count_if({quoted_col} < low_fence OR {quoted_col} > high_fence) AS outlier_count"
            ),
        )
    )


def box_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, fences_df: DataFrame
) -> DataFrame:
    """Return rows strictly outside their group's fences, with the ``side`` and ``fence`` crossed."""
    quoted_col = quote_identifier(value_col)
    return (
        join_group_summary(df.filter(is_finite(value_col)), fences_df, group_cols)
        .filter(f"{quoted_col} < low_fence OR {quoted_col} > high_fence")
        .select(
            *df.columns,
            F.expr(f"if({quoted_col} < low_fence, 'low', 'high') AS side"),
            F.expr(f"if({quoted_col} < low_fence, low_fence, high_fence) AS fence"),
        )
    )
