import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm.decontamination import drop_contaminated, find_contamination
from paylens.llm.wu_manber import WuManber
from tests.llm.brute_force import contamination
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, table

# Synthetic benchmark items.
QUESTION = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:25])),
    (10, " ".join(QUESTION[5:25])),
    (3, "What is 2+2?"),
    (4, "Größe"),
    (5, "?!"),
    (6, None),
    (None, "nameless item"),
]
TEXTS = [
    ", ".join(QUESTION).upper(),
    " -- ".join(QUESTION),
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[12:24]),
    f"{' '.join(QUESTION[:13])} {generate_text(1, 247)}",
    f"{' '.join(QUESTION[:13])} {generate_text(1, 248)}",
    "so WHAT is 2 2 and what is 2",
    "a nameless item",
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 1000), st.integers(1, 13), st.integers(2, 4))
def test_wu_manber_finds_all_occurrences(seed, width, alphabet_size):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, alphabet_size, 700)
    substrings = [text[pos : pos + width] for pos in (0, 120, 127, 128, 700 - width)]
    patterns = np.unique(
        [*substrings, *rng.integers(0, alphabet_size, (5, width))], axis=0
    )
    windows = np.lib.stride_tricks.sliding_window_view(text, width)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(map(list, zip(*WuManber(patterns).find(text)))) == expected.tolist()


@pytest.mark.parametrize(
    ("items", "pass_bytes"),
    [(BENCHMARK_ITEMS, 10**6), (BENCHMARK_ITEMS, 150), ([], 10)],
)
def test_find_contamination_matches_brute_force(spark, items, pass_bytes):
    benchmark = table(spark, "item_id long, text string", items)
    annotated = find_contamination(
        make_corpus(spark, ROWS, 1), benchmark, "found", pass_bytes=pass_bytes
    )
    actual = annotated.select("doc_id", "found.*").drop("n_hit")
    assert_same_rows(
        actual, [(doc_id, *contamination(text, items)) for doc_id, text in ROWS]
    )


def test_drops_only_contaminated_rows(spark):
    actual = drop_contaminated(
        make_corpus(spark, ROWS),
        table(spark, "item_id long, text string", BENCHMARK_ITEMS),
    )
    clean_rows = [row for row in ROWS if not contamination(row[1], BENCHMARK_ITEMS)[-1]]
    assert ROWS[5] in clean_rows and ROWS[4] not in clean_rows
    assert_same_rows(actual, make_corpus(spark, clean_rows))
