"""Compute document lengths in flat, unindexed token files by scanning for separators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.files import open_file
from paylens.llm.scans import exclusive_scan
from paylens.llm.staging import staging
from paylens.llm.tasks import make_batch_factory

BLOCK_TOKENS = 1 << 20

_BLOCKS_PER_TASK = 64
_SEPARATORS_SCHEMA = "block_start long, ends array<long>"


def _plan_file_blocks(
    spark: SparkSession, path: str, bytes_per_id: int, block_tokens: int
) -> DataFrame:
    """Split files into blocks using only their sizes; ``block_start`` is a global token offset."""
    listing_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    truncation_error = F.raise_error(
        F.concat("path", F.lit(" ends in the middle of an id."))
    )
    token_count = F.when(
        F.col("length") % bytes_per_id == 0, F.expr(f"length div {bytes_per_id}")
    )
    sizes_df = listing_df.select(
        "path", token_count.otherwise(truncation_error).alias("tokens")
    )
    files_df = exclusive_scan(sizes_df, ["path"], sums={"file_start": "tokens"})
    offsets = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    return files_df.withColumn("offset", F.explode(offsets)).select(
        "path",
        "offset",
        F.least(F.col("tokens") - F.col("offset"), F.lit(block_tokens)).alias("size"),
        (F.col("file_start") + F.col("offset")).alias("block_start"),
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_no``, ``start``, ``n_tokens`` and ``closed`` per document in flat token files.

    The files under ``path`` are read in name order as one stream of ``id_type`` values, so a
    document may span blocks and files. ``n_tokens`` includes the terminating ``separator``, so
    consecutive separators produce a document of length 1. Tokens after the last separator form a
    final document with ``closed`` set to false. Empty input returns no rows, and a file that ends
    partway through an id raises an error.

    Blocks are searched independently. A prefix scan then computes, for each block, the number of
    documents that ended before it and the end offset of the last one.
    """
    bytes_per_id = np.dtype(id_type).itemsize
    make_batch = make_batch_factory(_SEPARATORS_SCHEMA)

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with open_file(block["path"]) as file:
                    data = file.read_at(
                        block["size"] * bytes_per_id, block["offset"] * bytes_per_id
                    )
                separator_offsets = np.flatnonzero(
                    np.frombuffer(data, id_type) == separator
                )
                yield make_batch(
                    [block["block_start"]],
                    [block["block_start"] + separator_offsets + 1],
                )

    blocks_df = _plan_file_blocks(spark, path, bytes_per_id, block_tokens)
    n_blocks, n_ids, last_block_start = blocks_df.agg(
        F.count("*"), F.sum("size"), F.max("block_start")
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    with staging(spark) as stage:
        separators_df = stage(
            blocks_df.repartition(n_partitions).mapInArrow(
                find_separators, _SEPARATORS_SCHEMA
            )
        )
        block_stats_df = separators_df.withColumns(
            {"found": F.size("ends"), "last": F.array_max("ends")}
        )
        cumulative_df = exclusive_scan(
            block_stats_df,
            ["block_start"],
            sums={"first_doc": "found"},
            maxima={"open_from": "last"},
        )

    doc_starts = F.array_prepend("ends", F.zeroifnull("open_from"))
    spans_df = cumulative_df.select(
        "first_doc",
        "block_start",
        F.posexplode(
            F.arrays_zip(doc_starts.alias("start"), F.col("ends").alias("end"))
        ),
    )
    start, end = F.col("col.start"), F.col("col.end")
    stream_end = F.when(F.col("block_start") == F.lit(last_block_start), F.lit(n_ids))
    return spans_df.select(
        (F.col("first_doc") + F.col("pos")).alias("doc_no"),
        start.alias("start"),
        (F.coalesce(end, stream_end) - start).alias("n_tokens"),
        end.isNotNull().alias("closed"),
    ).filter("n_tokens > 0")
