"""Count, mean and variance aggregates with an optional frequency ``weight`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.sql import quote_identifier


def total_weight(weight: str | None) -> Column:
    """Return the sum of the weights, or the row count if unweighted."""
    return F.sum(weight) if weight else F.count("*")


def _weighted_mean_sql(value_sql: str, weight: str) -> str:
    weight_sql = quote_identifier(weight)
    return f"sum({value_sql} * {weight_sql}) / sum(if({value_sql} IS NULL, NULL, {weight_sql}))"


def weighted_mean(column: str, weight: str | None) -> Column:
    """Return the optionally weighted mean of a column, ignoring nulls."""
    return (
        F.expr(_weighted_mean_sql(f"double({quote_identifier(column)})", weight))
        if weight
        else F.avg(column)
    )


def weighted_variance(column: str, weight: str | None) -> Column:
    """Return the optionally weighted population variance, or exactly 0 if no values differ."""
    x = f"double({quote_identifier(column)})"
    variance = f"var_pop({x})"
    if weight:
        variance = f"greatest({_weighted_mean_sql(f'{x} * {x}', weight)} - pow({_weighted_mean_sql(x, weight)}, 2), 0)"
    return F.expr(f"if(min({x}) < max({x}), {variance}, 0)")
