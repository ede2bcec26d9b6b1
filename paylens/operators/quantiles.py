"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
summarizes each group as row counts per value range, and refines only the ranges that contain a
requested quantile position.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.execution import (
    join_group_summary,
    materialize_lookup_table,
    scratch_table,
    materialize_table,
)
from paylens.functions.numbers import is_finite, magnitude_bucket
from paylens.functions.sql import quote_identifier, number_literal

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

MAX_SORTED_VALUES = 1_000_000
_BUCKETS_PER_RANGE = 4_096


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return ``row_count``, ``mean`` and the named quantiles of each group's finite values.

    The first scan counts values in buckets one percent wide. The second sorts the distinct values
    of the buckets that contain a quantile position. Buckets that may exceed ``max_sorted`` distinct
    values are first split by additional scans, which bounds the sort size for any distribution.
    """
    bucketed_df = df.filter(is_finite(value_col)).select(
        *by,
        F.col(value_col).cast("double").alias("value"),
        magnitude_bucket(value_col).alias("bucket"),
    )
    covers_quantile = " OR ".join(
        _covers_quantile_sql(p, rounding)
        for p in quantiles.values()
        for rounding in ("floor", "ceil")
    )
    group_window = Window.partitionBy(*by)
    bucket_stats = (
        bucketed_df.groupBy(*by, "bucket")
        .agg(*_range_aggregates(), F.sum("value").alias("total"))
        .withColumns(
            {
                "below": F.sum("weight").over(group_window.orderBy("low"))
                - F.col("weight"),
                "row_count": F.sum("weight").over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
    )
    ranges = materialize_lookup_table(bucket_stats.filter(covers_quantile))
    while not ranges.filter(f"most_values > {max_sorted}").isEmpty():
        ranges = materialize_lookup_table(
            _split_ranges(bucketed_df, ranges, by, max_sorted).filter(covers_quantile)
        )
    distinct_values = _split_ranges(bucketed_df, ranges, by, max_sorted)
    return (
        interpolate_quantiles(distinct_values, [*by, "total"], "low", quantiles)
        .withColumn("mean", F.expr("total / row_count"))
        .drop("total")
    )


def _range_aggregates() -> list[Column]:
    """Return aggregates for a range's min, max, row count and distinct-count upper bound.

    The bound counts the integers between min and max, plus one per row with a fractional value.
    """
    max_distinct_sql = "max(value) - min(value) + 1 + count_if(value != rint(value))"
    return [
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS weight"),
        F.expr(
            f"if(min(value) = max(value), 1, least(count(*), {max_distinct_sql})) AS most_values"
        ),
    ]


def _quantile_position_sql(probability: float) -> str:
    return f"({number_literal(probability)} * (row_count - 1))"


def _covers_quantile_sql(probability: float, rounding: str) -> str:
    return f"{rounding}{_quantile_position_sql(probability)} BETWEEN below AND below + weight - 1"


def _split_ranges(
    bucketed_df: DataFrame, ranges: DataFrame, by: Sequence[str], max_sorted: int
) -> DataFrame:
    """Split each range into its distinct values, or into equal-width buckets if it is too large."""
    parent_cols = [*by, "bucket", "below", "row_count", "total"]
    subrange_key = F.expr(
        f"if(most_values <= {max_sorted}, value,"
        f" floor((value - low) / (high - low) * {_BUCKETS_PER_RANGE}))"
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*parent_cols).orderBy("low")
    )
    return (
        join_group_summary(bucketed_df, ranges, [*by, "bucket"])
        .filter("value BETWEEN low AND high")
        .groupBy(*parent_cols, subrange_key.alias("part"))
        .agg(*_range_aggregates())
        .withColumn("below", F.expr("below - weight") + cumulative_weight)
        .drop("part")
    )


def interpolate_quantiles(
    ranked_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles from distinct values with ``weight``, ``below`` and ``row_count`` columns.

    Quantile p is the sorted value at position p * (n - 1), interpolated between its neighbours.
    """

    def build_quantile_sql(probability: float) -> str:
        lower, upper = (
            f"max({quote_identifier(value_col)}) FILTER (WHERE {_covers_quantile_sql(probability, rounding)})"
            for rounding in ("floor", "ceil")
        )
        return (
            f"{lower} + {_quantile_position_sql(probability)} % 1 * ({upper} - {lower})"
        )

    quantile_exprs = [
        F.expr(build_quantile_sql(probability)).alias(name)
        for name, probability in quantiles.items()
    ]
    return ranked_df.groupBy(*by, "row_count").agg(*quantile_exprs)


def _partition_prefix_sum(column: str, data_type: str) -> Column:
    """Return the exclusive prefix sum within each partition, avoiding a window's shuffle."""

    def prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            sums = np.cumsum(np.append(total, batch.to_numpy()))
            total = sums[-1]
            yield pa.array(sums[:-1])

    return F.arrow_udf(prefix_sum, data_type).asNondeterministic()(
        F.col(column).cast(data_type)
    )


def sort_with_prefix_sums(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort in one shuffle and add per-partition prefix sums.

    Adds ``slice_no`` (partition ID), ``place`` (monotonically increasing row ID) and ``below``
    (total ``weight`` of the preceding rows in the partition).
    """
    data_type = (
        "double" if dict(df.dtypes)["weight"] in ("float", "double") else "bigint"
    )
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = {
        "slice_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
        "below": _partition_prefix_sum("weight", data_type),
    }
    return sorted_df.withColumns(columns)


def with_cumulative_weight(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add per-group sums of ``weight``: ``below`` (preceding rows) and ``row_count`` (all rows).

    ``order`` must be unique within each group. The input is materialized and range-partitioned,
    so a large group can span multiple partitions. Each partition is summed independently and
    then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    with scratch_table(df) as staged_df:
        partitioned_df = materialize_table(
            sort_with_prefix_sums(staged_df, [*by, *order]), "running-totals"
        )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*by, "slice_no")
        .agg(F.sum("weight").alias("weight"), F.min_by("below", "place").alias("start"))
        .withColumn(
            "offset",
            F.zeroifnull(F.sum("weight").over(preceding_window)) - F.col("start"),
        )
        .withColumn("row_count", F.sum("weight").over(group_window))
        .drop("weight", "start")
    )
    return (
        join_group_summary(
            partitioned_df, materialize_lookup_table(offsets), [*by, "slice_no"]
        )
        .withColumn("below", F.expr("below + offset"))
        .drop("slice_no", "place", "offset")
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.00025,
) -> DataFrame:
    """Estimate each group's quantiles in one scan, with relative rank error up to ``rank_error``."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(is_finite(value_col))
        .groupBy(*by)
        .agg(F.count("*").alias("row_count"), estimates.alias("found"))
        .select(
            *by,
            "row_count",
            *[F.get("found", i).alias(name) for i, name in enumerate(quantiles)],
        )
    )
