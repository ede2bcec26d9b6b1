"""Helpers for running vectorized Python in Spark tasks on size-limited batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.llm.arrays import lengths_to_offsets, slices

SLICE_BYTES = 1 << 20


def _byte_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slices(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy()), max_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` or a single oversized value."""
    for batch in batches:
        for row_slice in _byte_slices(batch[column], max_bytes):
            yield batch[row_slice]


def make_batch_factory(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return a function that builds a batch with ``schema`` from one array or list per field."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def make_batch(*columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(data_type)
                if isinstance(values, pa.Array)
                else pa.array(values, data_type)
            )
            for values, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return make_batch


def struct_udf(
    function: Callable[..., Sequence], schema: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a struct-valued UDF from a function that maps Arrow columns to one array per field.

    The first column must be string or binary; each call receives about ``max_bytes`` of it.
    """
    make_batch = make_batch_factory(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            make_batch(
                *function(*(column[row_slice] for column in columns))
            ).to_struct_array()
            for row_slice in _byte_slices(columns[0], max_bytes)
        ]
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into filters and run it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()


class _SelfContainedPickle:
    """Unpickles as the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
