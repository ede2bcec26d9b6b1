"""Predefined queries that each apply one corpus operator to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.execution import spread
from paylens.llm.corpus import in_fold
from paylens.llm.decontamination import find_contamination
from paylens.llm.hamming_search import find_nearest_codes, sign_code
from paylens.llm.language_id import fit_language_id, identify_language
from paylens.llm.language_model import fit_and_score
from paylens.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from paylens.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from paylens.llm.quality import fit_quality, score_quality
from paylens.llm.repeats import find_repeats
from paylens.llm.staging import materialize
from paylens.llm.token_store import read_tokens, write_tokens
from paylens.llm.tokens import Encoder, get_tokenizer_path
from paylens.sources.catalog import table_path
from paylens.sources.folders import new_run_folder

END_OF_DOCUMENT_ID = 2
QUERY_STRIDE = 20


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "documents"))


def default_encoder() -> Encoder:
    """Return the byte-level BPE encoder (vocabulary size 50,257, end-of-document id 2)."""
    return Encoder(get_tokenizer_path(), END_OF_DOCUMENT_ID)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on removing repeated 200-byte substrings, first copies included."""
    return find_repeats(_read_documents(spark, data_dir), keep_first=False).select(
        "doc_id",
        "repeats.n_bytes",
        "repeats.n_removed",
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens and return their positions."""
    chunks = tokenize_and_chunk(_read_documents(spark, data_dir), default_encoder())
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, "found"
    ).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        "found.contaminated",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a bit-packed token store and return a checksum per stored document."""
    store_dir = out_dir or new_run_folder(spark, "tokens")
    write_tokens(read_input(spark, data_dir, "documents"), store_dir, default_encoder())
    return (
        read_tokens(spark, store_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigram Jaccard similarity >= 0.8."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilaritySettings(shingle_words=2)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the 10 nearest in the table by sign-bit Hamming distance."""
    embeddings = read_input(spark, data_dir, "embeddings")
    sign_codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    codes = materialize(sign_codes, "codes")
    return find_nearest_codes(codes, codes.filter(F.col("id") % QUERY_STRIDE == 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, using a model trained with a 20% holdout."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_quality(docs, read_input(spark, data_dir, "labels").filter(~held_out))
    predicted = F.col("quality.accepted").cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "quality.score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of every document, using a model trained with a 20% holdout."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    model, scores = fit_and_score(docs, training=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using classifiers trained with a 25% holdout."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_language(docs, fit_language_id(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )
