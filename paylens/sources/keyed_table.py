"""A merge-on-read table whose upsert cost scales with the size of the change, not the table."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.sources.key_filters import semi_join_keys, anti_join_keys
from paylens.sources.tables import (
    BatchTable,
    SnapshotTable,
    get_latest_per_key,
    write_with_success_marker,
)


def _max_overlap_depth(manifest: pa.Table) -> int:
    """Return the maximum number of files whose key ranges overlap at any single key."""
    mins, maxs = (
        np.sort(manifest[bound].drop_null().to_numpy()) for bound in ("low", "high")
    )
    return (np.searchsorted(mins, mins, "right") - np.searchsorted(maxs, mins)).max(
        initial=0
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per key, defined by the highest ``order`` values.

    A manifest lists the base files and their key ranges. An upsert writes only the latest rows for
    the incoming keys as a change batch, which overrides those keys in the base. Precedence depends
    only on row values, so upserts are idempotent and order-independent. Once ``max_batches`` have
    accumulated, they are compacted into the affected base files. Keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    order: tuple[str, ...]
    max_batches: int = 64
    rows_per_file: int = 4_000_000
    _loaded: dict[str, pa.Table] = field(
        default_factory=dict, init=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has a base snapshot. Without one, it starts out empty."""
        return self._manifests.exists()

    def has_ordered_base(self) -> bool:
        """Return whether any base row has ``order`` values.

        If so, an upsert must compare its input with the base, and reads the input multiple times.
        """
        manifest, _ = self._state()
        return manifest is not None and any(manifest["has_order"].to_pylist())

    def create(self, df: DataFrame) -> DataFrame:
        """Create or replace the table and return its rows.

        Keys in ``df`` must be unique. Missing columns are filled with null.
        """
        manifest = self._write_files(df.to(StructType.fromDDL(self.schema)))
        self._commit(manifest)
        return self._scan(manifest)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows for new keys and replace older rows for existing keys."""
        manifest, batches = self._state()
        df = df.to(StructType.fromDDL(self.schema))
        if manifest is not None:
            # Skip files without order values, since incoming rows always supersede their rows.
            df = self._with_stored(df, manifest.filter(manifest["has_order"]), df)
        batches.write(self._latest(df))
        if len(batches.finished()) >= self.max_batches:
            self.compact()

    def compact(self) -> None:
        """Merge the change batches into the base, rewriting only the affected files."""
        manifest, batches = self._state()
        changes = batches.read(self.schema)
        if manifest is None:
            self.create(self._latest(changes))
            return
        touched = self._touched(manifest, changes)
        merged_df = self._merged(self._scan(manifest.filter(touched)), changes)
        self._commit(
            pa.concat_tables(
                [manifest.filter(~touched), self._write_by_range(merged_df)]
            )
        )

    def read(self) -> DataFrame:
        """Return the latest row for every key, scanning the base once."""
        manifest, batches = self._state()
        base = self._scan(manifest)
        return (
            self._merged(base, batches.read(self.schema)) if batches.exists() else base
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for ``keys``, pruning base files by key range."""
        manifest, batches = self._state()
        changes = batches.read(self.schema)
        if batches.exists():
            changes = semi_join_keys(changes, keys.select(self.key))
        return self._latest(
            changes if manifest is None else self._with_stored(changes, manifest, keys)
        )

    @property
    def _manifests(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/manifest")

    def _state(self) -> tuple[pa.Table | None, BatchTable]:
        """Return the current manifest and pending batches, stored under the next base version."""
        version, manifest = -1, None
        if self.exists():
            version, manifest_dir = self._manifests.latest()
            if manifest_dir not in self._loaded:
                self._remember(
                    manifest_dir, self.spark.read.parquet(manifest_dir).toArrow()
                )
            manifest = self._loaded[manifest_dir]
        return manifest, BatchTable(self.spark, f"{self.path}/changes/{version + 1}")

    def _remember(self, manifest_dir: str, manifest: pa.Table) -> None:
        self._loaded.clear()
        self._loaded[manifest_dir] = manifest

    def _commit(self, manifest: pa.Table) -> None:
        manifest_dir = self._manifests.unused_folder()
        write_with_success_marker(
            self.spark.createDataFrame(manifest).coalesce(1), manifest_dir
        )
        self._remember(manifest_dir, manifest)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.key, self.order).select(self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = anti_join_keys(base, changes.select(self.key))
        return unchanged_df.union(self._latest(changes))

    def _with_stored(
        self, df: DataFrame, manifest: pa.Table, keys: DataFrame
    ) -> DataFrame:
        """Union ``df`` with the rows matching ``keys`` in the files listed in ``manifest``."""
        if not len(manifest):
            return df
        existing_df = self._scan(manifest.filter(self._touched(manifest, keys)))
        return df.unionByName(semi_join_keys(existing_df, keys.select(self.key)))

    def _scan(self, manifest: pa.Table | None) -> DataFrame:
        names: Sequence[str] = [] if manifest is None else manifest["name"].to_pylist()
        paths = [f"{self.path}/base/{name}" for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _touched(self, manifest: pa.Table, keys: DataFrame) -> np.ndarray:
        """Return a boolean mask of the files whose key range contains any of ``keys``.

        Tasks emit only file indices, so the keys are never shuffled or collected.
        """
        mins = manifest["low"].to_numpy()
        maxs = manifest["high"].to_numpy()

        def find_matching_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            mask = np.zeros(len(mins), bool)
            for batch in batches:
                sorted_keys = np.sort(batch[0].to_numpy(zero_copy_only=False))
                mask |= np.searchsorted(sorted_keys, maxs, "right") > np.searchsorted(
                    sorted_keys, mins
                )
            yield pa.record_batch({"file_no": np.flatnonzero(mask)})

        matches = (
            keys.select(self.key)
            .mapInArrow(find_matching_files, "file_no bigint")
            .distinct()
            .toArrow()
        )
        return np.isin(np.arange(len(manifest)), matches["file_no"].to_numpy())

    def _write_files(self, df: DataFrame) -> pa.Table:
        """Write base files, repartitioning by range only if their key ranges overlap too much.

        The input is usually already in key order, so the first write skips the shuffle.
        """
        manifest = self._write(df)
        if _max_overlap_depth(manifest) <= max(2, math.isqrt(len(manifest))):
            return manifest
        return self._write_by_range(self._scan(manifest))

    def _write_by_range(self, df: DataFrame) -> pa.Table:
        return self._write(
            df.repartitionByRange(self.key).sortWithinPartitions(self.key)
        )

    def _write(self, df: DataFrame) -> pa.Table:
        """Write base files and return a manifest entry for each."""
        out_dir = BatchTable(self.spark, f"{self.path}/base").unused_folder()
        write_with_success_marker(df, out_dir, maxRecordsPerFile=self.rows_per_file)
        file_name = F.substring_index("_metadata.file_path", "/", -2).alias("name")
        has_order = F.bool_or(F.array_max(F.array(*map(F.isnotnull, self.order))))
        key_bounds = F.min(self.key).alias("low"), F.max(self.key).alias("high")
        by_file = (
            self.spark.read.schema(self.schema).parquet(out_dir).groupBy(file_name)
        )
        manifest = by_file.agg(*key_bounds, has_order.alias("has_order")).toArrow()
        return pa.table(manifest.columns, manifest.column_names)
