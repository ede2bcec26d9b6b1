"""Store a tokenized corpus as bit-packed binary files with random access by document.

Directory layout::

    ids/NNNNNN.bin   shards in ``bit_packing`` format, holding all token ids in ``doc_id`` order
    documents/       Parquet: shard, offset within the shard and token count per document
    shards/          Parquet: token count and global token offset per shard; written last
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.arrays import to_binary_column, lengths_to_offsets, slices
from paylens.llm.bit_packing import BLOCK_IDS, PackedReader, PackedWriter
from paylens.llm.corpus import document_key, select_id_and_text
from paylens.llm.files import create_file, open_file
from paylens.llm.scans import exclusive_scan
from paylens.llm.tasks import make_batch_factory, broadcast_model, slice_batches
from paylens.llm.tokens import ENCODING_SLICE_BYTES, Encoder
from paylens.sources.folders import exists, qualify_path

_DOCUMENTS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_SHARDS_SCHEMA = "shard int, shard_tokens long, tokens_before long"
_TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_READ = 1 << 20
_IDS_PER_TASK = 64 << 20


def shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file in a token store."""
    return f"{folder}/ids/{shard:06d}.bin"


def write_tokens(
    docs_df: DataFrame, folder: str, encoder: Encoder, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenize documents and write the ids to a new folder at the vocabulary's minimum bit width.

    Documents are sorted by ``doc_id``, nulls last. Null text is treated as empty and produces only
    the end id. Duplicate rows are preserved, and empty input creates an empty store. The texts are
    shuffled once; each task then streams its range partition into one shard.
    """
    spark = docs_df.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists; a token store needs a new folder.")
    folder = qualify_path(spark, folder)
    bit_width = max(encoder.largest_id().bit_length(), 1)
    broadcast_encoder = broadcast_model(spark, encoder)
    make_batch = make_batch_factory(_DOCUMENTS_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        with create_file(shard_path(folder, shard)) as stream:
            writer = PackedWriter(stream, bit_width, block_ids)
            for batch in slice_batches(
                chain([first_batch], batches), max_bytes=ENCODING_SLICE_BYTES
            ):
                ids, offsets = broadcast_encoder.value.encode(batch["text"])
                starts = writer.n_ids + offsets[:-1]
                writer.append(ids)
                yield make_batch(
                    batch["doc_id"], [shard] * len(batch), starts, np.diff(offsets)
                )
            writer.finish()

    keyed_df = select_id_and_text(docs_df).withColumn("key", document_key())
    sorted_df = (
        keyed_df.repartitionByRange("key").sortWithinPartitions("key").drop("key")
    )
    sorted_df.mapInArrow(write_shard, _DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents"
    )

    index_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    shard_sizes_df = index_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shards_df = exclusive_scan(
        shard_sizes_df, ["shard"], sums={"tokens_before": "shard_tokens"}
    )
    shards_df.write.parquet(f"{folder}/shards")


def read_tokens(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read documents from a token store as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. Given a predicate on ``doc_id``, only blocks with matching documents are read.
    """
    folder = qualify_path(spark, folder)
    make_batch = make_batch_factory(_TOKENS_SCHEMA)

    def read_contiguous_docs(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = docs["offset"][0].as_py() + lengths_to_offsets(
            docs["n_tokens"].to_numpy()
        )
        with open_file(shard_path(folder, docs["shard"][0].as_py())) as file:
            reader = PackedReader(file)
            for row_slice in slices(offsets, _IDS_PER_READ):
                chunk, bounds = (
                    docs[row_slice],
                    offsets[row_slice.start : row_slice.stop + 1],
                )
                ids = to_binary_column(
                    reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield make_batch(
                    chunk["doc_id"], chunk["start"], chunk["n_tokens"], ids
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, offset, size = (
                batch[c].to_numpy() for c in ("shard", "offset", "n_tokens")
            )
            gaps = (
                np.flatnonzero((np.diff(shard) != 0) | (np.diff(offset) != size[:-1]))
                + 1
            )
            for start, stop in pairwise([0, *gaps, len(batch)]):
                yield from read_contiguous_docs(batch[start:stop])

    index_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    if predicate is not None:
        index_df = index_df.filter(predicate)
    shards_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    doc_offsets_df = index_df.join(shards_df, "shard").select(
        *index_df.columns, (F.col("tokens_before") + F.col("offset")).alias("start")
    )
    # Size partitions by token count, since the index is tiny compared with the data it references.
    n_ids = index_df.agg(F.sum("n_tokens")).first()[0] or 0
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, n_ids // _IDS_PER_TASK
    )
    sorted_df = doc_offsets_df.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_df.mapInArrow(read_partition, _TOKENS_SCHEMA)
