import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.llm.anchors import find_anchored_runs, split_run_by_pivot
from paylens.llm.repeats import find_repeats, remove_repeats
from paylens.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.brute_force import without_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows

FRAGMENTS = ["a", "b", "ab" * 9, "abc" * 5, "quite another"]
PASSAGE = generate_text("passage", 60)
ORIGINAL = generate_text("original", 300)
TEXTS = [
    ORIGINAL,
    ORIGINAL,
    apply_random_edits(ORIGINAL, 1, 4),
    "a" * 1000,
    "spam " * 9000,
    f"{generate_text(1, 50)} | {generate_text(1, 50)}",
    "x" + generate_text(2, 60, "abc")[:199] + "y",
    "z" + generate_text(2, 60, "abc")[:199] + "w",
    generate_text(3, 60, "def")[:200],
    generate_text(3, 60, "def")[:200],
    PASSAGE[:150],
    PASSAGE[150:300],
    *(
        f"{generate_text(n + 10, n)} {PASSAGE} {generate_text(n + 100, 30)}"
        for n in range(40)
    ),
]


def summarize_repeats(repeats_df):
    span_count = F.size("repeats.spans")
    return repeats_df.select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", span_count, "repeats.kept"
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=8, max_size=60), st.integers(1, 4)
)
def test_longest_previous_factors_match_brute_force(values, min_length):
    data, depth = bytes(values), 8
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data) - 7), depth
    )
    for pos, factor in zip(
        suffix_array, longest_previous_factors(suffix_array, lcp, min_length)
    ):
        common_prefixes = (
            os.path.commonprefix([data[pos:][:depth], data[prev_pos:]])
            for prev_pos in range(pos)
        )
        max_length = max(map(len, common_prefixes), default=0)
        assert factor == (max_length if max_length >= min_length else 0)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abé", max_size=80), min_size=1, max_size=5), st.integers(2, 30)
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window_size
):
    anchor_by_window, covered_positions = {}, []
    for text_index, start, count, anchor, may_repeat in zip(
        *find_anchored_runs(pa.array(texts), window_size)
    ):
        windows = [
            texts[text_index].encode()[pos : pos + window_size]
            for pos in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == count
        covered_positions += [(text_index, pos) for pos in range(start, start + count)]
    window_counts = [len(text.encode()) - window_size + 1 for text in texts]
    assert covered_positions == [
        (text_index, pos)
        for text_index, count in enumerate(window_counts)
        for pos in range(count)
    ]


def refine_anchor_runs(texts, window_size):
    """Return the distinct runs for each anchor, before and after one round of refinement."""
    runs_before = defaultdict(set)
    runs_after = defaultdict(set)
    for text_index, start, count, anchor, _ in zip(
        *find_anchored_runs(pa.array(texts), window_size)
    ):
        runs_before[int(anchor)].add(
            texts[text_index].encode()[start : start + count + window_size - 1]
        )
    for anchor, runs in runs_before.items():
        for run in runs:
            sub_runs = list(
                split_run_by_pivot(run, anchor, max(runs, key=len), window_size)
            )
            covered_positions = [
                pos
                for start, count, *_ in sub_runs
                for pos in range(start, start + count)
            ]
            assert covered_positions == list(range(len(run) - window_size + 1))
            for start, count, new_anchor, _ in sub_runs:
                runs_after[new_anchor].add(run[start : start + count + window_size - 1])
    return runs_before, runs_after


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20)))
def test_equal_windows_still_share_an_anchor_after_refinement(fragments):
    anchor_by_window = {}
    for anchor, runs in refine_anchor_runs(["", *map("".join, fragments)], 30)[
        1
    ].items():
        windows = {run[pos : pos + 30] for run in runs for pos in range(len(run) - 29)}
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )


def test_refinement_reduces_anchor_skew_from_common_passage():
    texts = [
        f"{generate_text(n, 40)} {PASSAGE} {generate_text(n + 0.5, 40)}"
        for n in range(400)
    ]
    max_runs_before, max_runs_after = (
        max(map(len, runs.values())) for runs in refine_anchor_runs(texts, 200)
    )
    assert max_runs_before == 400 and max_runs_after < 40


@pytest.mark.parametrize("crowded_runs", [3, 1000])
def test_removing_all_occurrences_matches_brute_force(spark, crowded_runs):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    repeats_df = find_repeats(
        make_corpus(spark, rows), keep_first=False, crowded_runs=crowded_runs
    )
    expected = without_repeats([text for _, text in rows], 200, keep_first=False)
    assert_same_rows(
        summarize_repeats(repeats_df),
        [(row[0], *summary) for row, summary in zip(rows, expected)],
    )


@pytest.mark.parametrize(
    ("min_bytes", "crowded_runs"), [(200, 3), (200, 1000), (9, 1000)]
)
def test_keeping_first_occurrence_matches_brute_force(spark, min_bytes, crowded_runs):
    docs = make_corpus(spark, enumerate(TEXTS))
    repeats_df = find_repeats(docs, min_bytes=min_bytes, crowded_runs=crowded_runs)
    expected = without_repeats(TEXTS, min_bytes, keep_first=True)
    assert_same_rows(
        summarize_repeats(repeats_df),
        [(doc_id, *summary) for doc_id, summary in enumerate(expected)],
    )


def test_remove_repeats_preserves_utf8_boundaries_and_unaffected_rows(spark):
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first byte.
    rows = [
        (1, f"é{PASSAGE}é"),
        (2, f"©{PASSAGE}è"),
        (3, PASSAGE),
        (None, f"{PASSAGE}!"),
    ]
    docs = make_corpus(spark, [*rows, *EDGE_CASE_ROWS])
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        make_corpus(spark, [rows[0], (2, "©è"), (None, "!"), *EDGE_CASE_ROWS]),
    )
