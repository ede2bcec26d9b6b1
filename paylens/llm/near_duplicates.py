"""Near-duplicate document detection using LSH banding over HyperMinHash sketches.

1. Collapse documents with identical shingle sets into one node.
2. Bucket nodes by each band of registers, and fetch full shingle sets only for nodes that collide.
3. Compare each candidate with one pivot neighbour, which already connects most of each group.
4. Resolve buckets that still span several components: small buckets by pairwise comparison, hot
   buckets by prefix filtering on their members' rarest shingles. No bucket is dropped or truncated.

Candidate pairs are prefiltered by their sketch estimate, then verified by exact Jaccard similarity.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm import candidate_pairs, hyperminhash
from paylens.llm.arrays import flatten_values, to_list_column, matrix_to_binary_column
from paylens.llm.components import connected_components
from paylens.llm.corpus import document_key, unique_column_name
from paylens.llm.hyperminhash import NUM_BUCKETS
from paylens.llm.skew import join_skewed_totals
from paylens.llm.staging import Stage, measured_broadcasts, staging, materialize
from paylens.llm.tasks import struct_udf

HOT_BUCKET_THRESHOLD = 16

_MAX_BAND_MISS_PROBABILITY = 1e-5
_PREFILTER_STDDEVS = 5


@dataclass(frozen=True)
class SimilaritySettings:
    """Word shingle size and minimum Jaccard similarity for two texts to be near-duplicates."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.05 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 0.05 to 1."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a rational number, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def band_rows(self) -> int:
        """The largest band size with a false negative rate below 1 in 100,000 at the threshold."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (NUM_BUCKETS // rows)
            for rows in range(1, 33)
        }
        return max(
            rows
            for rows, rate in miss_rates.items()
            if rate < _MAX_BAND_MISS_PROBABILITY
        )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_values(column, hyperminhash.REGISTER_TYPE)[0].reshape(
        -1, NUM_BUCKETS
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_texts(texts):
        hashes, offsets = hyperminhash.shingle_sets(texts, shingle_words)
        fingerprints = matrix_to_binary_column(
            hyperminhash.fingerprints(hashes, offsets)
        )
        return (
            np.diff(offsets),
            fingerprints,
            matrix_to_binary_column(hyperminhash.sketch(hashes, offsets)),
        )

    sketch_col = struct_udf(
        sketch_texts, "n_shingles long, fingerprint binary, registers binary"
    )("text")
    sketches = docs.select(
        "doc_id", document_key().alias("key"), sketch_col.alias("found")
    )
    return sketches.select("doc_id", "key", "found.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with a node id and its first document."""
    by_shingle_set = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    first_doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "key")]
    nodes = by_shingle_set.agg(
        *first_doc_aggs, F.any_value("registers").alias("registers")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_bucket_collisions(nodes: DataFrame, band_rows: int) -> DataFrame:
    """Return each ``node`` of each multi-node LSH ``bucket``, with the bucket size as ``count``."""

    def compute_buckets(registers):
        keys = hyperminhash.band_keys(_decode_registers(registers), band_rows)
        return [to_list_column(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])]

    buckets_col = struct_udf(compute_buckets, "buckets array<long>")("registers")
    banded = nodes.select("node", buckets_col.alias("found"))
    node_buckets = banded.select("node", F.explode("found.buckets").alias("bucket"))
    return join_skewed_totals(
        node_buckets,
        node_buckets.groupBy("bucket").count().filter("count > 1"),
        "bucket",
    )


def _build_candidate_sets(
    docs: DataFrame, nodes: DataFrame, collisions: DataFrame, shingle_words: int
):
    """Return colliding nodes with their sketch, full shingle set and collision-count weight."""

    def compute_shingles(texts):
        hashes, offsets = hyperminhash.shingle_sets(texts, shingle_words)
        return [to_list_column(hashes.view(np.int64), offsets)]

    tie_break = F.xxhash64("node") / 2.0**64
    weights = collisions.groupBy("node").agg(
        (F.sum("count") + tie_break).alias("weight")
    )
    texts = docs.select(document_key().alias("key"), "text")
    candidates = texts.join(nodes.join(weights, "node"), "key").dropDuplicates(["node"])
    shingles_col = struct_udf(compute_shingles, "shingles array<long>")("text")[
        "shingles"
    ]
    return candidates.select(
        "node", "weight", "n_shingles", "registers", shingles_col.alias("shingles")
    )


def _join_pair_columns(
    pairs: DataFrame, candidate_sets: DataFrame, *columns: str
) -> DataFrame:
    for side in ("left", "right"):
        prefixed_cols = [F.col(column).alias(f"{side}_{column}") for column in columns]
        pairs = pairs.join(
            candidate_sets.select(F.col("node").alias(side), *prefixed_cols), side
        )
    return pairs


def _verify_pairs(
    pairs: DataFrame, candidate_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return pairs that meet the threshold, prefiltering on sketches before joining full sets."""
    threshold = similarity.threshold
    exact_threshold = similarity.fraction

    def prefilter(left, right, left_sizes, right_sizes):
        estimates, n_buckets = hyperminhash.estimate_jaccard(
            _decode_registers(left),
            _decode_registers(right),
            left_sizes.to_numpy(),
            right_sizes.to_numpy(),
        )
        stddevs = np.sqrt(threshold * (1 - threshold) / n_buckets)
        return [estimates >= threshold - _PREFILTER_STDDEVS * stddevs - 1 / n_buckets]

    @F.arrow_udf("boolean")
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        is_similar = []
        for left_set, right_set in zip(left, right):
            overlap = len(
                np.intersect1d(left_set.values, right_set.values, assume_unique=True)
            )
            is_similar.append(
                Fraction(overlap, len(left_set) + len(right_set) - overlap)
                >= exact_threshold
            )
        return pa.array(is_similar, pa.bool_())

    input_cols = [
        "left_registers",
        "right_registers",
        "left_n_shingles",
        "right_n_shingles",
    ]
    with_sketches = _join_pair_columns(pairs, candidate_sets, "registers", "n_shingles")
    prefiltered = with_sketches.filter(
        struct_udf(prefilter, "likely boolean")(*input_cols)["likely"]
    )
    with_shingles = _join_pair_columns(
        prefiltered.select("left", "right"), candidate_sets, "shingles"
    )
    return with_shingles.filter(verify("left_shingles", "right_shingles")).select(
        "left", "right"
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    hot_bucket_threshold: int,
    stage: Stage,
) -> DataFrame:
    collisions = stage(_find_bucket_collisions(nodes, similarity.band_rows))
    candidate_sets = stage(
        _build_candidate_sets(docs, nodes, collisions, similarity.shingle_words)
    )
    initial_pairs = candidate_pairs.pivot_pairs(
        collisions, candidate_sets.select("node", "weight")
    )
    components = connected_components(
        _verify_pairs(initial_pairs, candidate_sets, similarity), stage
    )

    unresolved = stage(
        candidate_pairs.filter_unresolved_buckets(
            _with_component_labels(collisions, components)
        )
    )
    max_bucket_size = unresolved.agg(F.max("count")).first()[0]
    if max_bucket_size is None:
        return components
    pairs = candidate_pairs.small_bucket_pairs(
        unresolved.filter(F.col("count") <= hot_bucket_threshold)
    )
    if max_bucket_size > hot_bucket_threshold:
        hot_bucket_nodes = unresolved.filter(
            F.col("count") > hot_bucket_threshold
        ).select("node", "component")
        hot_bucket_sets = candidate_sets.join(hot_bucket_nodes.distinct(), "node")
        prefix_pairs = candidate_pairs.prefix_filter_pairs(
            hot_bucket_sets, similarity.fraction, stage
        )
        pairs = pairs.union(prefix_pairs)
    edges = _verify_pairs(pairs.distinct(), candidate_sets, similarity)
    return connected_components(edges.union(components), stage)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and
    ``first``. ``component_id`` is the smallest id in the component, and ``first`` flags the
    document with that id. Text is split on ASCII whitespace, and only A-Z is lowercased.

    Every edge is verified on the full sets of 64-bit shingle hashes. An edge is missed only if no
    band matches or the estimate is five standard deviations too low: about 1 in 100,000 for a pair
    at the threshold, and far less often above it.

    Texts that are null or have no words match nothing. Null ids sort last. Rows that share an id
    are distinguished by their ``document_key``, and duplicate rows get identical results. Buckets
    larger than ``hot_bucket_threshold`` use prefix filtering instead of pairwise comparison.
    """
    with measured_broadcasts(docs.sparkSession), staging(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs, similarity.shingle_words))
        nodes = stage(_build_nodes(sketches))
        labelled = _with_component_labels(
            nodes,
            _find_components(docs, nodes, similarity, hot_bucket_threshold, stage),
        )
        first_doc_aggs = [
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("first_key"),
        ]
        groups = join_skewed_totals(
            labelled, labelled.groupBy("component").agg(*first_doc_aggs), "component"
        )
        group_lookup = groups.select("fingerprint", "first_id", "first_key")
        result = sketches.join(group_lookup, "fingerprint", "left").select(
            "doc_id",
            "key",
            "n_shingles",
            F.coalesce("first_id", "doc_id").alias("component_id"),
            (F.coalesce("first_key", "key") == F.col("key")).alias("first"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each group from ``find_near_duplicate_groups``."""
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter("first")
        .select(F.col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        canonical_keys.distinct().hint("merge"), key_col, "semi"
    ).drop(key_col)
