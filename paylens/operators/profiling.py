"""Data profiling for any DataFrame: row previews, shape and missing value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.numbers import finite_or_null


def normalize_missing_values(df: DataFrame) -> dict[str, Column]:
    """Return an expression for each column, converting NaN and infinite values to null."""
    return {
        name: finite_or_null(name) if dtype in ("float", "double") else F.col(name)
        for name, dtype in df.dtypes
    }


def preview(df: DataFrame, key_col: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by a unique key."""
    return df.orderBy(key_col).limit(num_rows)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and present and missing counts, in a single scan."""
    normalized = normalize_missing_values(df)
    summary_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(normalized)).alias("column_count"),
            F.count(normalized[name]).alias("present_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_to_rows(df, summary_structs).withColumn(
        "missing_count", F.expr("row_count - present_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the row count and missing value count for each column."""
    return column_summary(df).select("column_name", "row_count", "missing_count")


def null_counts_by_stage(
    df: DataFrame, stages: Mapping[str, tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Count rows and nulls at several pipeline stages in a single scan.

    ``stages`` maps each stage name to its row filter and column expressions.
    """
    summary_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.count_if(row_filter).alias("row_count"),
            F.count_if(F.when(row_filter, F.isnull(expr))).alias("missing_count"),
        )
        for stage, (row_filter, column_exprs) in stages.items()
        for name, expr in column_exprs.items()
    ]
    return _aggregate_to_rows(df, summary_structs)


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*aggregates).alias("described")).select(F.inline("described"))


def unpivot_classes(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot columns to ``(column_name, class_name)`` rows so one aggregation covers them all."""
    return df.unpivot(
        list(passthrough_cols), list(columns), "column_name", "class_name"
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each non-missing value, sorted by descending frequency."""
    values_df = df.select(normalize_missing_values(df)[column].alias(column)).dropna()
    counts_df = values_df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts_df.orderBy(F.desc("row_count"), column)


def ranked_means(df: DataFrame, category_col: str, value_col: str) -> DataFrame:
    """Average ``value_col`` by a low-cardinality column and rank the means in ascending order."""
    means_df = df.groupBy(category_col).agg(
        F.count("*").alias("row_count"), F.avg(value_col).alias("mean")
    )
    return means_df.withColumn(
        "rank_no", F.row_number().over(Window.orderBy("mean", category_col))
    )
