"""Drop or impute missing values. Fill values are fitted and applied in separate steps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paylens.execution import collect_bounded
from paylens.functions.numbers import is_finite
from paylens.operators.profiling import normalize_missing_values
from paylens.operators.quantiles import MEDIAN, exact_quantiles

MAX_DISTINCT_NUMBERS = 50_000


@dataclass(frozen=True)
class ColumnStatistics:
    """Medians and modes by column name, or None where all of a column's values are missing."""

    row_count: int
    values: dict[str, Any]
    mode_rows: dict[str, int]


def fit_statistics(
    df: DataFrame,
    medians: Sequence[str] = (),
    modes: Sequence[str] = (),
    max_distinct: int = MAX_DISTINCT_NUMBERS,
) -> ColumnStatistics:
    """Compute exact medians for numeric columns and modes for string columns.

    Mode ties resolve to the smallest string. A single scan covers all columns if there are at most
    ``max_distinct`` distinct numeric values; otherwise, medians use distributed selection.
    """
    columns = [*medians, *modes]
    if not columns:
        return ColumnStatistics(df.count(), {}, {})
    max_rows = len(columns) + max_distinct
    rows = _count_values(df, medians, modes).take(max_rows + 1)
    if not rows:
        return ColumnStatistics(0, dict.fromkeys(columns), dict.fromkeys(modes, 0))
    if len(rows) > max_rows:
        mode_stats = fit_statistics(df, modes=modes)
        median_values = {name: _median_by_selection(df, name) for name in medians}
        return replace(mode_stats, values=median_values | mode_stats.values)

    counts = {
        name: [r for r in rows if r.column_no == i] for i, name in enumerate(columns)
    }
    values = {name: _median_from_counts(counts[name]) for name in medians}
    values |= {name: counts[name][0].mode for name in modes}
    row_count = sum(row.weight for row in counts[columns[0]])
    return ColumnStatistics(
        row_count, values, {name: counts[name][0].mode_rows for name in modes}
    )


def _count_values(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Return value counts for each numeric column and one row with each string column's mode."""
    normalized = normalize_missing_values(df)
    null_double = F.expr("double(NULL)")
    null_string = F.expr("string(NULL)")
    pairs = [(normalized[name].cast("double"), null_string) for name in numeric_cols]
    pairs += [(null_double, normalized[name]) for name in string_cols]
    value_structs = [
        F.struct(
            F.lit(i).alias("column_no"), number.alias("number"), text.alias("text")
        )
        for i, (number, text) in enumerate(pairs)
    ]
    mode_sql = "min(struct(-count AS rarity, text)) FILTER (WHERE text IS NOT NULL) AS commonest"
    return (
        df.select(F.inline(F.array(*value_structs)))
        .groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no", "number")
        .agg(F.expr("sum(count) AS weight"), F.expr(mode_sql))
        .selectExpr(
            "*", "commonest.text AS mode", "coalesce(-commonest.rarity, 0) AS mode_rows"
        )
    )


def _median_from_counts(counts: Sequence[Row]) -> float | None:
    sorted_counts = sorted(
        (row.number, row.weight) for row in counts if row.number is not None
    )
    if not sorted_counts:
        return None
    values, weights = zip(*sorted_counts)
    cum_weights = np.cumsum(weights)
    lower, upper = np.searchsorted(
        cum_weights, [(cum_weights[-1] - 1) // 2, cum_weights[-1] // 2], "right"
    )
    return (values[lower] + values[upper]) / 2


def _median_by_selection(df: DataFrame, column: str) -> float | None:
    rows = collect_bounded(exact_quantiles(df, [], column, MEDIAN), 1, "medians")
    return rows[0].median if rows else None


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    dtypes = dict(df.dtypes)
    for name in columns:
        df = df.filter(
            is_finite(name)
            if dtypes[name] in ("float", "double")
            else F.isnotnull(name)
        )
    return df


def build_imputed_columns(
    df: DataFrame, fill_values: Mapping[str, Any]
) -> dict[str, Column]:
    """Build expressions replacing each column's missing values with its fill value, else null."""
    return {
        name: (
            F.coalesce(value, F.lit(fill_values[name]))
            if name in fill_values
            else value
        )
        for name, value in normalize_missing_values(df).items()
    }


def impute(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Impute missing values from ``fill_values``, ignoring columns that are not in ``df``."""
    return df.withColumns(
        {
            c: v
            for c, v in build_imputed_columns(df, fill_values).items()
            if c in fill_values
        }
    )
