"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing ``labels``
and ``benchmark``. All stages except the last preserve the input columns. See each stage's operator
for how nulls, empty strings, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.decontamination import drop_contaminated
from paylens.llm.near_duplicates import drop_near_duplicates
from paylens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from paylens.llm.quality import drop_low_quality, fit_quality
from paylens.llm.queries import default_encoder, read_input
from paylens.llm.repeats import remove_repeats
from paylens.llm.staging import staging, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents scoring below 0.3."""
    return drop_low_quality(
        docs, fit_quality(docs, read_input(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 200-byte passages, keeping the first occurrence, and update ``n_chars``."""
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark passages."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 1,024 token IDs."""
    return assemble_sequences(
        assign_chunks_to_sequences(tokenize_and_chunk(docs, default_encoder()))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    *filter_stages, (_, final_transform) = STAGES
    docs = read_input(spark, sf_dir, "documents")
    with staging(spark) as write_staged:
        for _, transform in filter_stages:
            docs = write_staged(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), "sequences")
