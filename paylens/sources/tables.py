"""Versioned Parquet tables with overwrite and append semantics.

Every write goes to a new versioned folder and is committed only once Spark has written its
``_SUCCESS`` marker. Readers therefore never see a partial write, a failed job leaves the table
unchanged, and a job may read the table it is overwriting. Nothing is deleted: superseded folders
remain until their owner cleans them up.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.sources import folders

_WRITE_DIR_GLOB = "[0-9]" * 10 + "-" + "[0-9]" * 4
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class MissingTableError(FileNotFoundError):
    """Raised when a table has no committed write."""


def write_with_success_marker(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options
) -> None:
    """Write to a new folder with a ``_SUCCESS`` marker, even if the cluster disables markers."""
    df.write.options(**_SUCCESS_MARKER_OPTIONS, **options).partitionBy(
        *partition_by
    ).parquet(folder)


def _parse_write_version(path: str) -> int:
    return int(path.rpartition("/")[2].partition("-")[0])


@dataclass(frozen=True)
class VersionedWrites:
    """A folder of ``VERSION-ATTEMPT`` writes; each version uses its latest committed attempt."""

    spark: SparkSession
    path: str
    marker: str = "_SUCCESS"

    def finished(self) -> dict[int, str]:
        """Map each committed version to its folder, in ascending version order."""
        markers = folders.find(
            self.spark, f"{self.path}/{_WRITE_DIR_GLOB}/{self.marker}"
        )
        paths = [marker.removesuffix(f"/{self.marker}") for marker in markers]
        return {_parse_write_version(path): path for path in paths}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last() is not None

    def latest(self) -> tuple[int, str]:
        """Return the version and folder of the latest committed write."""
        if (path := self._last()) is None:
            raise MissingTableError(f"Nothing has been written to {self.path}.")
        return _parse_write_version(path), path

    def _last(self) -> str | None:
        """Find the latest committed folder with one listing and usually just one marker check."""
        newest_first = folders.find_descending(
            self.spark, f"{self.path}/{_WRITE_DIR_GLOB}"
        )
        committed = (
            p for p in newest_first if folders.exists(self.spark, f"{p}/{self.marker}")
        )
        return next(committed, None)

    def unused_folder(self, version: int | None = None) -> str:
        """Return the folder for a new write attempt at ``version`` (default: the next version)."""
        if version is None:
            version = (
                _parse_write_version(latest_path) + 1
                if (latest_path := self._last())
                else 0
            )
        stem = f"{self.path}/{version:010d}"
        attempts = [
            int(path.rpartition("-")[2])
            for path in folders.find(self.spark, f"{stem}-*")
        ]
        return f"{stem}-{max(attempts, default=-1) + 1:04d}"


class TextLog(VersionedWrites):
    """A small human-readable table, stored as one tab-separated file per write."""

    def write(self, df: DataFrame, order: str) -> DataFrame:
        """Write the rows sorted by ``order`` with a header line, and read them back."""
        folder = self.unused_folder()
        csv_options = {"sep": "\t", "header": True}
        df.repartition(1).sortWithinPartitions(order).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).csv(folder, **csv_options)
        return self.spark.read.csv(folder, df.schema, **csv_options)


class _ParquetWrites(VersionedWrites):
    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the rows as ``version`` (default: the next version), and read them back."""
        folder = self.unused_folder(version)
        write_with_success_marker(df, folder, partition_by)
        return self._scan([folder], df.schema)

    def _scan(self, paths: Sequence[str], schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)


class SnapshotTable(_ParquetWrites):
    """A table in which each write replaces all rows."""

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan([self.latest()[1]], schema)


class BatchTable(_ParquetWrites):
    """A table in which each write appends a batch, and rewriting a version replaces its batch."""

    def read(self, schema: StructType | str, partition: str | None = None) -> DataFrame:
        """Read all committed batches, optionally only one partition folder of each."""
        paths = list(self.finished().values())
        if partition:
            partition_paths = set(
                folders.find(self.spark, f"{self.path}/*/{partition}")
            )
            paths = sorted(
                partition_paths.intersection(f"{path}/{partition}" for path in paths)
            )
        return self._scan(paths, schema)


def get_latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` values for each key; nulls sort lowest.

    Partial aggregation leaves one row per key and task before the shuffle, so a frequently
    updated key does not cause skew.
    """
    value_cols = [column for column in df.columns if column != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    )
    return latest.select(key, "latest.*").select(*df.columns)
