import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from paylens.llm import hyperminhash
from paylens.llm.arrays import lengths_to_offsets
from paylens.llm.candidate_pairs import prefix_filter_pairs
from paylens.llm.components import connected_components
from paylens.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from paylens.llm.queries import near_duplicate_components
from paylens.llm.staging import staging
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, collect_as_dict, table


def build_sketches(*hash_sets):
    hashes = np.concatenate([np.sort(hash_set) for hash_set in hash_sets])
    return hyperminhash.sketch(
        hashes, lengths_to_offsets([len(hash_set) for hash_set in hash_sets])
    )


def test_register_encodes_leading_zeros_and_mantissa():
    smaller_hash = (7 << 56) | (0b0001_1010_0000_0011 << 40)
    larger_hash = (7 << 56) | (1 << 55)
    (registers,) = build_sketches(np.array([smaller_hash, larger_hash], np.uint64))
    assert registers[7] == (3 + 1) << 10 | 0b1010_0000_00
    assert np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        *np.random.default_rng(0).integers(0, 2**64, (300, 3000), np.uint64)
    )
    mean_collisions = (
        (registers[:150, None] == registers[None, 150:]).sum(axis=2).mean()
    )
    expected = hyperminhash.expected_collisions(np.array([3000]), np.array([3000]))
    assert mean_collisions == pytest.approx(expected[0], rel=0.15)


@pytest.mark.parametrize("shared", [0, 500, 900])
def test_jaccard_estimates_approximate_true_similarity(shared):
    hashes = np.random.default_rng(shared).integers(
        0, 2**64, (100, 2000 - shared), np.uint64
    )
    sizes = np.full(100, 1000)
    left = build_sketches(*hashes[:, :1000])
    right = build_sketches(*hashes[:, -1000:])
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(shared / (2000 - shared), abs=0.01)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    with staging(spark) as stage:
        components_df = connected_components(
            table(spark, "a long, b long", edges), stage
        )
        expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
            [*range(101, 200), 500], 100
        )
        assert collect_as_dict(components_df, "node", "component") == expected


@pytest.mark.parametrize(
    ("shingle_words", "crowded_bucket"), [(2, 16), (2, 1), (5, 1000)]
)
def test_near_duplicate_groups_match_brute_force(spark, shingle_words, crowded_bucket):
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 60)
    window_source_words = generate_text("drift", 200).split()
    texts = [
        *(apply_random_edits(base_text, seed, 1 + seed % 9) for seed in range(80)),
        *(f"{passage} {generate_text(seed, 4 + seed)}" for seed in range(40)),
        *(
            " ".join(window_source_words[start : start + 100])
            for start in range(0, 100, 9)
        ),
        *["Exact COPY of it", "exact  copy\nof it"] * 20,
        "a b c d e",
        "a b c d e f",
        "one",
        "É",
        "é",
    ]
    rows = [
        *zip(random.Random(1).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, rows), SimilaritySettings(shingle_words), crowded_bucket
    )
    expected = list(brute_force.near_duplicate_groups(rows, shingle_words))
    assert_same_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_prefix_filter_excludes_texts_sharing_only_a_common_passage(spark):
    rows = [(n, n, [*range(60), *range(n * 100, n * 100 + 10)]) for n in range(1, 99)]
    shingles_df = table(spark, "node long, component long, shingles array<long>", rows)
    with staging(spark) as stage:
        assert (
            prefix_filter_pairs(
                shingles_df, SimilaritySettings().fraction, stage
            ).count()
            == 0
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text = generate_text("base", 300)
    rows = [
        (5, base_text),
        (3, apply_random_edits(base_text, 1, 2)),
        (None, base_text),
        (8, apply_random_edits(base_text, 2, 100)),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus(spark, [*rows, *EDGE_CASE_ROWS]))
    assert_same_rows(
        deduplicated_df,
        make_corpus(spark, [rows[1], rows[3], *dict.fromkeys(EDGE_CASE_ROWS)]),
    )


@pytest.fixture
def explained_writes(monkeypatch):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


def test_drop_near_duplicates_avoids_auto_broadcast_and_preserves_config(
    spark, explained_writes, capsys
):
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    base_text = generate_text("base", 300)
    drop_near_duplicates(
        make_corpus(spark, [(1, base_text), (2, apply_random_edits(base_text, 1, 2))])
    ).explain()
    plans = capsys.readouterr().out
    assert "right_shingles" in plans and "Broadcast" not in plans
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None


def test_bigram_shingle_sets_use_shuffle_join(
    spark, small_dir, explained_writes, capsys
):
    near_duplicate_components(spark, small_dir)
    plans = capsys.readouterr().out
    assert "right_shingles" in plans and "Broadcast" not in plans
