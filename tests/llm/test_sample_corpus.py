"""Test the built-in queries against reference implementations on a full sample corpus."""

import math
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from paylens.llm import queries
from tests.llm import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    documents_df = queries.read_input(spark, small_dir, "documents")
    return documents_df.select("doc_id", "text").orderBy("doc_id").collect()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_repeated_passages(spark, small_dir, rows):
    reference_results = brute_force.without_repeats(
        [text for _, text in rows], 200, keep_first=False
    )
    expected = [
        (row[0], *stats, sha256(retained_bytes).hexdigest())
        for row, (*stats, retained_bytes) in zip(rows, reference_results)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_near_duplicate_components(spark, small_dir, rows):
    expected = [
        (*row, row[0] == row[2]) for row in brute_force.near_duplicate_groups(rows, 2)
    ]
    assert_same_rows(queries.near_duplicate_components(spark, small_dir), expected)


def test_benchmark_contamination(spark, small_dir, rows):
    benchmark_rows = queries.read_input(spark, small_dir, "benchmark").collect()
    expected = []
    for doc_id, text in rows:
        n_words, matches, names, is_contaminated = brute_force.contamination(
            text, benchmark_rows
        )
        digest = sha256(",".join(names).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, len(matches), len(names), digest, is_contaminated)
        )
    assert_same_rows(queries.benchmark_contamination(spark, small_dir), expected)


def test_stored_token_ids(spark, small_dir, rows):
    token_ids_by_doc = [brute_force.token_ids(text) for _, text in rows]
    offsets = accumulate(map(len, token_ids_by_doc), initial=0)
    expected = [
        (row[0], offset, len(token_ids), checksum(token_ids))
        for row, token_ids, offset in zip(rows, token_ids_by_doc, offsets)
    ]
    assert_same_rows(queries.stored_token_ids(spark, small_dir), expected)


def test_packed_pieces_have_high_packing_efficiency(spark, small_dir, rows):
    token_ids_by_doc = {doc_id: brute_force.token_ids(text) for doc_id, text in rows}
    chunks_pdf = queries.packed_pieces(spark, small_dir).toPandas()
    for chunk in chunks_pdf.itertuples():
        assert chunk.ids_crc32 == checksum(
            token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert chunks_pdf.length.sum() == sum(map(len, token_ids_by_doc.values()))
    assert chunks_pdf.length.sum() > 0.95 * 1024 * chunks_pdf.sequence_id.nunique()


def test_language_model_counts(spark, small_dir, rows):
    tokens_by_doc = {doc_id: [*brute_force.words(text), "end"] for doc_id, text in rows}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc
        if not is_held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens_by_doc.items():
        unigram_probs = [
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in doc_tokens
        ]
        token_stats = (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                *token_stats,
                sum(map(math.log10, unigram_probs)),
            )
        )
    assert_same_rows(
        queries.language_model_scores(spark, small_dir).drop("score"), expected
    )


def test_nearest_embeddings_have_full_recall(spark, small_dir):
    embeddings_pdf = (
        queries.read_input(spark, small_dir, "embeddings").orderBy("vec_id").toPandas()
    )
    vec_ids = embeddings_pdf.vec_id.tolist()
    sign_bits = np.stack(embeddings_pdf.embedding) > 0
    expected = []
    for query_id, query_bits in zip(vec_ids, sign_bits):
        if query_id % 20 == 0:
            neighbors = sorted(
                zip((sign_bits != query_bits).sum(axis=1).tolist(), vec_ids)
            )[:10]
            expected += [
                (query_id, rank, neighbor_id, distance)
                for rank, (distance, neighbor_id) in enumerate(neighbors, 1)
            ]
    assert_same_rows(queries.nearest_embeddings(spark, small_dir), expected)
