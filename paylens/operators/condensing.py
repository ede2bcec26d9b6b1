"""Aggregate training rows with identical features into weighted rows.

A squared-error fit needs only the label count, mean and variance for each distinct feature vector.
Features are classes, flags and years, so a large table has far fewer distinct vectors than rows.
Iterative algorithms can scan the full table once and run their remaining passes on the aggregate.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.execution import scratch_table
from paylens.functions.moments import total_weight, weighted_mean, weighted_variance
from paylens.functions.sql import quote_identifier
from paylens.operators.features import FeatureSpec, pack_flags
from paylens.operators.metrics import r_squared


def _label_moments(spec: FeatureSpec) -> list[Column]:
    variance = weighted_variance(spec.label, spec.weight)
    raw_mean = weighted_mean(spec.label, spec.weight)
    mean = F.when(variance == 0, F.max(spec.label)).otherwise(raw_mean)
    if spec.weight:
        variance += weighted_mean("label_variance", spec.weight)
    weight = total_weight(spec.weight)
    return [
        weight.alias("weight"),
        variance.alias("label_variance"),
        mean.alias(spec.label),
    ]


@contextmanager
def condensed(
    rows: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> Iterator[tuple[DataFrame, FeatureSpec]]:
    """Yield a temporary table grouped by the features and ``by``, along with its weighted spec.

    Each row has the group's mean label, ``label_variance``, total ``weight`` and any ``measures``.
    Already aggregated rows are re-aggregated using their weights. The table is only valid within
    the context.
    """
    bitmasks, unpacked_cols = pack_flags(list(spec.flags.values()))
    packed_cols = [bitmask.alias(name) for name, bitmask in bitmasks.items()]
    grouped = rows.groupBy(*by, *spec.numbers, *spec.classes, *packed_cols)
    aggregated_df = grouped.agg(*_label_moments(spec), *measures)
    with scratch_table(aggregated_df) as scratch_df:
        yield scratch_df.withColumns(unpacked_cols).drop(*bitmasks), replace(
            spec, weight="weight"
        )


def condensed_r2(
    scored_df: DataFrame, spec: FeatureSpec, by: Sequence[str]
) -> DataFrame:
    """Compute each group's ``row_count`` and ``r2`` on the original rows from scored aggregates."""
    squared_error = F.expr(
        f"label_variance + pow({quote_identifier(spec.label)} - prediction, 2)"
    )
    within_variance = weighted_mean("label_variance", spec.weight)
    return (
        scored_df.withColumn("squared_error", squared_error)
        .groupBy(*by)
        .agg(
            F.sum(spec.weight).alias("row_count"),
            weighted_mean("squared_error", spec.weight).alias("mse"),
            (within_variance + weighted_variance(spec.label, spec.weight)).alias(
                "variance"
            ),
        )
        .select(
            *by, "row_count", r_squared(*map(F.col, ["row_count", "mse", "variance"]))
        )
    )
