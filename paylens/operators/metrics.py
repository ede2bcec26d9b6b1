"""Regression metrics and model ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.sql import quote_identifier


def r_squared(row_count: Column, mse: Column, variance: Column) -> Column:
    """Compute R-squared: null for one row; for constant labels, 1 if the fit is perfect, else 0."""
    r2 = F.coalesce(1 - F.try_divide(mse, variance), (mse == 0).cast("double"))
    return F.when(row_count > 1, r2).alias("r2")


def error_aggregates(label_col: str, prediction_col: str) -> list[Column]:
    """Build the ``row_count``, ``mean_residual``, ``mae``, ``rmse`` and ``r2`` aggregates."""
    residual = f"({quote_identifier(label_col)} - {quote_identifier(prediction_col)})"
    row_count = F.count("*")
    mse = F.expr(f"avg({residual} * {residual})")
    return [
        row_count.alias("row_count"),
        F.expr(f"avg({residual}) AS mean_residual"),
        F.expr(f"avg(abs({residual})) AS mae"),
        F.sqrt(mse).alias("rmse"),
        r_squared(row_count, mse, F.var_pop(label_col)),
    ]


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`error_aggregates` for each group in a single aggregation."""
    return df.groupBy(*group_cols).agg(*error_aggregates(label_col, prediction_col))


def rank_models(metrics_df: DataFrame, tiebreaker_col: str) -> DataFrame:
    """Rank models (one per row) by descending R-squared, then by ascending ``tiebreaker_col``."""
    rank_window = Window.orderBy(F.desc_nulls_last("r2"), tiebreaker_col)
    return metrics_df.withColumn("rank_no", F.row_number().over(rank_window))


def find_best_index(scores: Sequence[float | None]) -> int:
    """Return the index of the highest score, taking the first on ties and ranking None last."""
    return max(
        range(len(scores)), key=lambda i: (scores[i] is not None, scores[i] or 0.0)
    )
