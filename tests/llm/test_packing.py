from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from paylens.llm.packing_plan import plan_packing
from paylens.llm.queries import default_encoder
from paylens.llm.tokens import ID_TYPE
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


def reference_bin_packing(lengths, capacity):
    """Pack items one at a time using greedy matching, then best fit, and return sorted bin loads."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_items:
        bin_loads.append(large_items.pop())
        if candidates := [
            length for length in large_items if bin_loads[-1] + length <= capacity
        ]:
            large_items.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_reference_bin_packing(histogram):
    bin_loads = defaultdict(int)
    assigned_counts = Counter()
    for length, first_item, count, first_bin, per_bin, offset in plan_packing(
        histogram, 30
    ):
        assert first_item == assigned_counts[length]
        assigned_counts[length] += count
        for i in range(count):
            assert bin_loads[first_bin + i // per_bin] == offset + i % per_bin * length
            bin_loads[first_bin + i // per_bin] += length
    assert assigned_counts == histogram
    assert sorted(bin_loads.values()) == reference_bin_packing(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_a_trillion_items():
    assert len(plan_packing({n: 10**9 + n**3 for n in range(1, 1025)}, 1024)) < 10_000


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        plan_packing({31: 1}, 30)


def test_sequences_contain_each_chunk_once_without_gaps(spark):
    rows = [*((n, generate_text(n, n % 40)) for n in range(300)), *EDGE_CASE_ROWS]
    chunks_df = tokenize_and_chunk(
        make_corpus(spark, rows), default_encoder(), capacity=64
    )
    sequences = assemble_sequences(
        assign_chunks_to_sequences(chunks_df, capacity=64)
    ).collect()

    actual, expected = Counter(), Counter()
    for row in sequences:
        chunks = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        actual.update(
            zip(row.doc_ids, row.pieces, (tuple(chunk.tolist()) for chunk in chunks))
        )
        assert row.offsets[0] == 0 and sum(map(len, chunks)) == row.n_tokens
    for doc_id, text in rows:
        ids = token_ids(text)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, chunk_index, tuple(ids[max(end - 64, 0) : end])] += 1
    assert actual == expected
    lengths = [len(ids) for *_, ids in expected.elements()]
    assert sorted(row.n_tokens for row in sequences) == reference_bin_packing(
        lengths, 64
    )
