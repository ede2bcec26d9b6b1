"""Per-column distribution drift between a baseline dataset and a current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.execution import (
    join_group_summary,
    create_local_table,
    materialize_lookup_table,
    materialize_table,
)
from paylens.operators.quantiles import with_cumulative_weight

_SIDES = ("old", "new")


def _count_values_by_side(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each column's values (``class`` or ``number``) in both datasets, in a single scan."""
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if dtype == "string" else F.lit(None))
            .cast("string")
            .alias("class"),
            (F.lit(None) if dtype == "string" else F.col(name))
            .cast("double")
            .alias("number"),
        )
        for name, dtype in old_df.dtypes
    ]
    unpivot_expr = F.inline(F.array(value_structs))
    is_new = F.col("is_new")
    old_values_df = old_df.select(F.lit(False).alias("is_new"), unpivot_expr)
    combined_df = old_values_df.union(new_df.select(F.lit(True), unpivot_expr))
    grouped = combined_df.groupBy("column_name", "class", "number")
    return grouped.agg(
        F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new")
    )


def column_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return old and new row counts and means, and a 0-1 ``distance``, per column of ``old_df``.

    String columns use the total variation distance. Numeric columns use the exact
    Kolmogorov-Smirnov distance, computed from a cumulative sum over their distinct values. The
    distance is null if either dataset has no values for the column.
    """
    counts_df = materialize_table(_count_values_by_side(old_df, new_df), "drift")
    has_value = "class IS NOT NULL OR number IS NOT NULL"
    aggregates = [
        F.expr(f"{agg_sql} AS {side}_{name}")
        for side in _SIDES
        for name, agg_sql in {
            "rows": f"sum({side})",
            "values": f"sum({side}) FILTER (WHERE {has_value})",
            "mean": f"try_divide(sum({side} * number), sum({side}) FILTER (WHERE {has_value}))",
        }.items()
    ]
    totals_df = materialize_lookup_table(
        counts_df.groupBy("column_name").agg(*aggregates)
    )
    freq_diffs_df = (
        join_group_summary(counts_df.filter(has_value), totals_df, ["column_name"])
        .filter("old_values > 0 AND new_values > 0")
        .selectExpr(
            "column_name", "number", "old / old_values - new / new_values AS weight"
        )
    )
    categorical_groups = freq_diffs_df.filter("number IS NULL").groupBy("column_name")
    cdf_diffs_df = with_cumulative_weight(
        freq_diffs_df.filter("number IS NOT NULL"), ["column_name"], ["number"]
    )
    distances_df = categorical_groups.agg(
        F.expr("least(sum(abs(weight)) / 2, 1) AS distance")
    ).union(
        cdf_diffs_df.groupBy("column_name").agg(
            F.expr("least(max(abs(below + weight)), 1)")
        )
    )
    column_rows = [{"column_name": name} for name in old_df.columns]
    return (
        create_local_table(old_df.sparkSession, column_rows, "column_name string")
        .join(totals_df, "column_name", "left")
        .join(distances_df, "column_name", "left")
        .fillna(0, ["old_rows", "new_rows"])
        .select(
            "column_name", "old_rows", "new_rows", "old_mean", "new_mean", "distance"
        )
    )
