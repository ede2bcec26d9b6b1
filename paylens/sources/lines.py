"""Read and write text files as DataFrames of lines. Large files are split across tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.execution import materialize_lookup_table
from paylens.sources.catalog import MAX_BATCH_BYTES


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a directory as ``(file_id, file_path, split_start, line_text)``.

    Files in a ``file_id=N`` partition directory are the parts of file N, ordered by name. Any other
    file is identified by a hash of its path.
    """
    return _add_file_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Like :func:`read_lines`, but as a stream that processes each file once, as it arrives."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return _add_file_metadata(reader.text(path, lineSep="\n", recursiveFileLookup=True))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(file_id, line_id, line_text)`` to a new directory, partitioned by ``file_id``.

    A large file is written as multiple part files.
    """
    # The reader strips a trailing carriage return as part of CRLF, so double it to preserve it.
    text_expr = r"if(endswith(line_text, '\r'), line_text || '\r', line_text)"
    sorted_lines = lines.orderBy("file_id", "line_id")
    sorted_lines.selectExpr("file_id", text_expr).write.partitionBy("file_id").text(
        path
    )


def _add_file_metadata(df: DataFrame) -> DataFrame:
    id_expr = "substring_index(substring_index(file_path, '/file_id=', -1), '/', 1)"
    return df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).selectExpr(
        f"if(contains(file_path, '/file_id='), bigint({id_expr}), xxhash64(file_path)) file_id",
        "file_path",
        "file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a sequential 0-based ``line_id``, ordered by file path and position within the file.

    ``lines`` must come directly from the file scan. A first pass counts the lines in each input
    split; a line's ID is the total count of all preceding splits plus its index in its own split.
    IDs do not depend on how the files are split across tasks.
    """
    split_keys = ["file_path", "split_start"]
    indexed_df = lines.withColumn("place", F.monotonically_increasing_id())
    stats = indexed_df.groupBy(*split_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    offset = F.sum("size").over(Window.orderBy(*split_keys)) - F.col("size")
    idx = F.col("place") - F.col("first")
    error = F.raise_error(
        F.lit("The files or their splits changed while they were being read.")
    )
    line_id = F.when(
        (idx >= 0) & (idx < F.col("size")), F.col("before") + idx
    ).otherwise(error)
    joined_df = indexed_df.join(
        materialize_lookup_table(stats.withColumn("before", offset)), split_keys, "left"
    )
    return joined_df.select(
        *lines.drop("split_start").columns, line_id.alias("line_id")
    )
