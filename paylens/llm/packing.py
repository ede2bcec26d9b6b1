"""Pack documents into training sequences, splitting only those longer than one sequence."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.execution import collect_bounded, create_local_table
from paylens.llm.arrays import to_binary_column, concat_ranges, element_row_indices
from paylens.llm.corpus import select_id_and_text, unique_column_name
from paylens.llm.packing_plan import plan_packing
from paylens.llm.staging import materialize
from paylens.llm.tasks import make_batch_factory, broadcast_model, slice_batches
from paylens.llm.tokens import ENCODING_SLICE_BYTES, Encoder

SEQUENCE_TOKENS = 1024

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = "length long, first_item long, count long, first_bin long, per_bin long, offset long"


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the
    rest are full. A null or empty text yields one chunk containing the end-of-document token.
    Duplicate rows and rows with a null id are processed like any other document. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    make_batch = make_batch_factory(_CHUNKS_SCHEMA)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=ENCODING_SLICE_BYTES):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = element_row_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            chunk_tokens = to_binary_column(
                token_ids, np.append(0, offsets[doc_indices] + ends)
            )
            yield make_batch(
                batch["doc_id"].take(doc_indices),
                chunk_indices,
                starts,
                ends - starts,
                chunk_tokens,
            )

    return select_id_and_text(docs).mapInArrow(chunk_documents, _CHUNKS_SCHEMA)


def _number_by_length(items: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add ``item``, a zero-based row number within each length.

    To avoid skew, the n items of each length are salted into about sqrt(n) buckets. Each bucket is
    numbered independently and then offset by the sizes of the preceding buckets, so no window
    partition holds all items of a frequent length.
    """
    salt_rows = [
        {"length": length, "slices": math.isqrt(n)} for length, n in histogram.items()
    ]
    salt_counts = F.broadcast(
        create_local_table(items.sparkSession, salt_rows, "length long, slices long")
    )
    salted = items.join(salt_counts, "length").withColumn(
        "slice", F.pmod("draw", "slices")
    )
    cumulative_window = Window.partitionBy("length").orderBy("slice")
    bucket_offsets = salted.groupBy("length", "slice").count()
    bucket_offsets = bucket_offsets.select(
        "length",
        "slice",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("shift"),
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("draw")) - 1
    )
    return salted.join(bucket_offsets, ["length", "slice"]).withColumn(
        "item", F.col("shift") + index_in_bucket
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, preserving other columns.

    Only the ``length`` column is required. ``plan_packing`` is applied to the whole table,
    regardless of partitioning: only the length histogram is collected to the driver, and each chunk
    is matched to the plan by its row number among chunks of the same length, ordered by row hash.
    Sequences are numbered from 0 and have no gaps.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    length_counts = collect_bounded(
        chunks.groupBy("length").agg(F.count("*")), capacity, "piece lengths"
    )
    histogram = dict(map(tuple, length_counts))
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan = F.broadcast(create_local_table(spark, placements, _PLAN_SCHEMA))

    payload_col = unique_column_name(chunks, "carried")
    row_hash = F.xxhash64(F.struct("*")).alias("draw")
    hashed = chunks.select(F.struct("*").alias(payload_col), "length", row_hash)
    numbered = _number_by_length(hashed, histogram)
    with_plan = numbered.join(plan, "length").withColumn(
        "nth", F.col("item") - F.col("first_item")
    )
    return with_plan.filter("nth >= 0 and nth < count").select(
        f"{payload_col}.*",
        F.expr("first_bin + nth div per_bin").alias("sequence_id"),
        F.expr("offset + nth % per_bin * length").alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate assigned chunks into one row per sequence.

    Each row has ``sequence_id``, ``n_tokens`` and ``ids``. The ``doc_ids``, ``pieces`` and
    ``offsets`` arrays have one element per chunk, in order, and are used to build attention masks.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    # A sequence's chunks rarely share a partition, so map-side aggregation would not help.
    sequences = assigned_chunks.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    ).select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.piece").alias("pieces"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
