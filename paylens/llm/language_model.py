"""Text scoring with a word-level probabilistic suffix tree trained on the corpus.

Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. Counts
cover the full training set. The word counts and the tree are DataFrames that grow with the corpus:
any word may appear in a context, and the thresholds for a context do not depend on corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.arrays import row_sums
from paylens.llm.gram_shards import (
    POSITIONS_PER_SHARD,
    count_grams,
    fit_router,
    sum_weights,
)
from paylens.llm.grams import (
    FIRST_WORD,
    PACKED_SCHEMA,
    START,
    GramRouter,
    hash_words_to_symbols,
    pack_symbols,
    build_symbol_stream,
)
from paylens.llm.staging import staging, materialize
from paylens.llm.suffix_tree import SmoothingSettings, build_suffix_tree
from paylens.llm.tasks import (
    make_batch_factory,
    broadcast_model,
    slice_batches,
    struct_udf,
)
from paylens.llm.words import split_words

_SLICE_BYTES = 4 << 20
_COUNT_BATCH_SIZE = 3 << 20
_SLICES_PER_BATCH = 8
_WORD_COUNTS_SCHEMA = "word binary, count long"
_ENCODED_TEXT_SCHEMA = (
    f"n_tokens long, n_listed long, least_score double, {PACKED_SCHEMA}"
)
_STREAM_COLUMNS = ("row", "codes", "escaped")
_KEYED_COUNTS_SCHEMA = "key long, route long, count long"


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the suffix tree.

    A context has up to ``max_context`` words and keeps the tokens that follow it at least
    ``min_count`` times.

    The last two settings control how work is distributed and do not affect scores. Words with a
    relative frequency of at least ``listed_share`` are broadcast, so there are at most
    ``1 / listed_share`` of them. Other words, and all n-grams, are looked up by hash in shards of
    about ``shard_places`` tokens.
    """

    max_context: int = 3
    min_count: int = 3
    smoothing: SmoothingSettings = SmoothingSettings()
    listed_share: float = 5e-7
    shard_places: int = POSITIONS_PER_SHARD

    def __post_init__(self):
        if self.max_context < 1 or self.min_count < 1:
            raise ValueError("A context needs at least one word and one occurrence.")


@dataclass(frozen=True)
class Vocabulary:
    """All word ``counts``, plus the frequent words (``listed``), few enough to broadcast."""

    counts: DataFrame
    listed: pa.Array
    listed_counts: np.ndarray
    listed_from: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    def probability(self, count):
        """Return a token's add-half smoothed probability, treating all unseen words as one type."""
        return (count + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: unigram counts, the ``tree`` from ``build_suffix_tree``, and a shard router."""

    vocabulary: Vocabulary
    tree: DataFrame
    router: GramRouter


def _count_words(texts: DataFrame) -> DataFrame:
    """Count words, pre-aggregating within each task before the shuffle."""
    make_batch = make_batch_factory(_WORD_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            buffer.append(split_words(batch["text"])[0])
            if (
                sum(map(len, buffer)) >= _COUNT_BATCH_SIZE
                or len(buffer) >= _SLICES_PER_BATCH
            ):
                yield make_batch(*pc.value_counts(pa.chunked_array(buffer)).flatten())
                buffer = []
        if buffer:
            yield make_batch(*pc.value_counts(pa.chunked_array(buffer)).flatten())

    return (
        texts.mapInArrow(count_partition, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _vocabulary(texts: DataFrame, min_broadcast_frequency: float) -> Vocabulary:
    counts = materialize(_count_words(texts), "words")
    n_texts = texts.count()
    n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    min_broadcast_count = math.ceil(min_broadcast_frequency * n_words)
    frequent = counts.filter(F.col("count") >= min_broadcast_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    broadcast_fields = (
        frequent["word"].combine_chunks(),
        frequent["count"].to_numpy(),
        min_broadcast_count,
    )
    return Vocabulary(
        counts,
        *broadcast_fields,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
    )


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *passthrough_cols: Column | str
) -> DataFrame:
    """Encode each text and compute its unigram score, treating non-broadcast words as unseen.

    Each text gets a ``row`` ID, which is stable only after the DataFrame is materialized.
    """
    symbol_counts = np.concatenate(
        [[0, vocabulary.n_texts], vocabulary.listed_counts, [0]]
    )
    unigram_log_probs = np.log10(vocabulary.probability(symbol_counts))
    unigram_log_probs[START] = 0
    vocabulary_bc = broadcast_model(
        docs.sparkSession, (vocabulary.listed, unigram_log_probs)
    )
    end_token_seen = vocabulary.n_texts > 0

    def encode(texts: pa.Array):
        broadcast_words, unigram_log_probs = vocabulary_bc.value
        symbols, offsets = build_symbol_stream(*split_words(texts), broadcast_words)
        n_listed = (
            row_sums((symbols >= FIRST_WORD).astype(np.int64), offsets) + end_token_seen
        )
        min_unigram_score = row_sums(
            unigram_log_probs[np.maximum(symbols, -1)], offsets
        )
        return (
            np.diff(offsets) - 1,
            n_listed,
            min_unigram_score,
            *pack_symbols(symbols, offsets),
        )

    encoded = struct_udf(encode, _ENCODED_TEXT_SCHEMA, _SLICE_BYTES)("text").alias(
        "found"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return (
        docs.select(*passthrough_cols, encoded)
        .select(row_id, "*", "found.*")
        .drop("found")
    )


def _build_language_model(
    encoded_docs: DataFrame, vocabulary: Vocabulary, settings: TreeSettings
) -> LanguageModel:
    streams = encoded_docs.select(*_STREAM_COLUMNS)
    unigram_prob_fn = vocabulary.probability
    router = fit_router(streams, settings.max_context + 1, settings.shard_places)
    with staging(encoded_docs.sparkSession) as stage:
        grams = count_grams(streams, router, settings.min_count, stage)
        tree = build_suffix_tree(
            grams, unigram_prob_fn, settings.max_context, settings.smoothing, stage
        )
        return LanguageModel(vocabulary, materialize(tree, "suffix-tree"), router)


def _non_broadcast_word_counts(model: LanguageModel) -> DataFrame:
    """Return the counts of non-broadcast words, keyed by symbol and routed like their n-grams."""
    vocabulary = model.vocabulary
    make_batch = make_batch_factory(_KEYED_COUNTS_SCHEMA)
    router_bc = broadcast_model(model.tree.sparkSession, model.router)

    def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = hash_words_to_symbols(batch["word"])
            yield make_batch(
                symbols, router_bc.value.routes(symbols[:, None]), batch["count"]
            )

    rare_words = vocabulary.counts.filter(F.col("count") < vocabulary.listed_from)
    return rare_words.mapInArrow(assign_keys, _KEYED_COUNTS_SCHEMA)


def _scores(encoded_docs: DataFrame, model: LanguageModel) -> DataFrame:
    with staging(encoded_docs.sparkSession) as stage:
        rare_words = stage(_non_broadcast_word_counts(model))
        rare_word_weights = rare_words.selectExpr(
            "key", "route", "log10((count + 0.5D) / 0.5D)"
        )
        weights = model.tree.select("key", "route", "weight").union(rare_word_weights)
        sums = sum_weights(
            encoded_docs.select(*_STREAM_COLUMNS), weights, model.router, stage
        )
        base_score = F.col("least_score") + F.col("word_weights")
        scores = encoded_docs.join(sums, "row").select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.col("word_hits")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gram_weights")).alias("score"),
        )
        return materialize(scores, "scores")


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Train a suffix tree on all texts, treating null texts as empty.

    Duplicate rows are counted each time. If there are no texts, every token is treated as unseen.
    """
    vocabulary = _vocabulary(docs.select("text"), settings.listed_share)
    with staging(docs.sparkSession) as stage:
        return _build_language_model(
            stage(_encode_documents(docs, vocabulary)), vocabulary, settings
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the text's log10 probability, with each token conditioned on its longest matching
    context. ``base_score`` uses only the root, an add-half unigram model. ``n_known`` counts the
    tokens seen in training. A null or empty text contains only the end token. Rows are scored
    independently, regardless of their IDs.
    """
    with staging(docs.sparkSession) as stage:
        return _scores(
            stage(_encode_documents(docs, model.vocabulary, "doc_id")), model
        )


def fit_and_score(
    docs: DataFrame, training: Column, settings: TreeSettings = TreeSettings()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents where ``training`` is true, then score all documents.

    Equivalent to ``fit_language_model`` followed by ``score_texts``, but encodes the texts only
    once. ``training`` must be deterministic; null is treated as false.
    """
    vocabulary = _vocabulary(
        docs.filter(training).select("text"), settings.listed_share
    )
    with staging(docs.sparkSession) as stage:
        encoded_docs = stage(
            _encode_documents(docs, vocabulary, "doc_id", training.alias("training"))
        )
        model = _build_language_model(
            encoded_docs.filter("training"), vocabulary, settings
        )
        return model, _scores(encoded_docs, model)
