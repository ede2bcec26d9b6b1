"""Stage intermediate tables in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from paylens.sources.folders import new_run_folder, scratch_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up the shuffle files no longer needed."""
    spark = df.sparkSession
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in shared storage, keeping the files for lazy results that read them."""
    return _write_and_read(df, new_run_folder(df.sparkSession, purpose))


@contextmanager
def staging(spark) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame. Staged tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def measured_broadcasts(spark) -> Iterator[None]:
    """Temporarily base automatic broadcast joins on AQE runtime statistics only.

    Spark's static estimate uses file sizes and assumes one element per array. A staged table of
    similar arrays can be 100 times that estimate, and broadcasting it would exhaust driver memory.
    """
    static_threshold = spark.conf.get(_BROADCAST_THRESHOLD_CONF)
    aqe_threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_CONF, None)
    spark.conf.set(_AQE_BROADCAST_THRESHOLD_CONF, aqe_threshold or static_threshold)
    spark.conf.set(_BROADCAST_THRESHOLD_CONF, "-1")
    try:
        yield
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_CONF, static_threshold)
        if aqe_threshold is None:
            spark.conf.unset(_AQE_BROADCAST_THRESHOLD_CONF)
