"""Distributed cumulative sums and maxima that avoid a single-partition window over all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.corpus import unique_column_name
from paylens.llm.staging import materialize


def exclusive_scan(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative sums and maxima over all preceding rows, ordered by ``order_by``.

    ``sums`` and ``maxima`` map output columns to source columns. For the first row, sums are 0 and
    maxima are null. Each range partition is scanned independently and combined with the totals of
    the preceding partitions; only those totals (one row per partition) go through a single task.
    Range partitioning evaluates ``df`` twice, so it should be cheap to compute.
    """
    maxima = maxima or {}
    partition_col = unique_column_name(df, "part")
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "scan",
    )
    aggregations = {name: (F.sum, source) for name, source in sums.items()}
    aggregations |= {name: (F.max, source) for name, source in maxima.items()}

    totals_df = partitioned_df.groupBy(partition_col).agg(
        *(f(source).alias(n) for n, (f, source) in aggregations.items())
    )
    preceding_partitions = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals_df = totals_df.withColumns(
        {n: f(n).over(preceding_partitions) for n, (f, _) in aggregations.items()}
    )

    preceding_rows = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scan_cols = {
        n: F.zeroifnull(n) + F.zeroifnull(F.sum(c).over(preceding_rows))
        for n, c in sums.items()
    }
    scan_cols |= {
        n: F.greatest(n, F.max(c).over(preceding_rows)) for n, c in maxima.items()
    }
    return (
        partitioned_df.join(F.broadcast(prefix_totals_df), partition_col)
        .withColumns(scan_cols)
        .drop(partition_col)
    )
