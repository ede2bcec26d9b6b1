"""Size-aware helpers for collecting, broadcasting and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.sources.folders import new_run_folder, scratch_folder, get_shared_folder

MAX_BROADCAST_ROWS = 100_000

T = TypeVar("T")


class TooManyRowsError(ValueError):
    """Raised when a configuration or summary table exceeds its row limit."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"There are more than {max_rows:,} {description}.")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a summary for joining back to its source rows.

    The result gets a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows. A larger one
    stays distributed and uses a shuffle join, in which Spark splits skewed partitions.
    """
    checkpointed_df = checkpoint_table(df)
    head = checkpointed_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return checkpointed_df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary using null-safe equality on the join keys.

    With no keys, the summary must have at most one row, whose values are added as literals.
    """
    if not keys:
        summary_rows = collect_bounded(summary, 1, "summaries of the whole table")
        values = summary_rows[0].asDict() if summary_rows else {}
        literals = {
            name: F.lit(values.get(name)).cast(dtype) for name, dtype in summary.dtypes
        }
        return rows.withColumns(literals).where(
            F.lit(bool(summary_rows) or how == "left")
        )
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before costly per-row work if there are too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder as Parquet, which later scans can prune."""
    return _write_and_read(df, new_run_folder(df.sparkSession, purpose))


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize a DataFrame in the shared folder for reuse in a ``with`` block."""
    with scratch_folder(df.sparkSession) as folder:
        yield _write_and_read(df, f"{folder}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, calls: Iterable[Callable[[], T]], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    After a failure, running calls may finish and pending calls are cancelled.
    """
    targets = [inheritable_thread_target(spark)(call) for call in calls]
    with ThreadPoolExecutor(max_workers=at_once or len(targets) or 1) as pool:
        return list(pool.map(lambda target: target(), targets))
