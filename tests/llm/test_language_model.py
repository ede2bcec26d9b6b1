import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paylens.llm import grams, queries
from paylens.llm.arrays import lengths_to_offsets
from paylens.llm.language_model import (
    TreeSettings,
    fit_and_score,
    fit_language_model,
    score_texts,
)
from paylens.llm.suffix_tree import SmoothingSettings
from tests.llm.brute_force import words
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, lost_once, collect_as_dict


class ReferenceTreeModel:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(
        self, texts, max_context=3, min_count=3, smoothing=SmoothingSettings()
    ):
        self.max_context = max_context
        self.states = {}
        next_token_counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    next_token_counts[history[start:]][token] += 1
        self.counts = next_token_counts.pop((), Counter())
        self.mass = self.counts.total() + 0.5 * (len(self.counts) + 1)
        for context in sorted(next_token_counts, key=len):
            frequent_counts = {
                token: n
                for token, n in next_token_counts[context].items()
                if n >= min_count
            }
            if frequent_counts:
                self.consider(
                    context,
                    frequent_counts,
                    next_token_counts[context].total(),
                    smoothing,
                )

    def steps(self, text):
        tokens = ("start", *words(text), "end")
        for i in range(1, len(tokens)):
            yield tokens[max(i - self.max_context, 0) : i], tokens[i]

    def consider(self, context, frequent_counts, total, smoothing):
        parent_probs = {
            token: self.probability(context[1:], token) for token in frequent_counts
        }
        remaining_count = total - sum(frequent_counts.values())
        remaining_parent_prob = 1 - sum(parent_probs.values())
        count_prob_pairs = [
            *zip(frequent_counts.values(), parent_probs.values()),
            (remaining_count, remaining_parent_prob),
        ]
        gain = sum(
            n * math.log(n / total / parent_prob)
            for n, parent_prob in count_prob_pairs
            if n
        )
        if gain > smoothing.min_gain * len(frequent_counts):
            smoothing_mass = smoothing.prior + smoothing.discount * len(frequent_counts)
            smoothed_counts = {
                t: n - smoothing.discount + smoothing_mass * parent_probs[t]
                for t, n in frequent_counts.items()
            }
            context_probs = {
                token: count / (total + smoothing.prior)
                for token, count in smoothed_counts.items()
            }
            self.states[context] = (
                context_probs,
                (1 - sum(context_probs.values())) / remaining_parent_prob,
            )

    def probability(self, history, token):
        while history and history not in self.states:
            history = history[1:]
        if not history:
            return (self.counts[token] + 0.5) / self.mass
        context_probs, backoff = self.states[history]
        return context_probs.get(token) or backoff * self.probability(
            history[1:], token
        )

    def scores(self, doc_id, text):
        steps = list(self.steps(text))
        n_in_vocab = sum(token in self.counts for _, token in steps)
        base_score = sum(math.log10(self.probability((), token)) for _, token in steps)
        score = sum(math.log10(self.probability(*step)) for step in steps)
        return doc_id, len(steps), n_in_vocab, base_score, score


def generate_markov_text(seed):
    """Generate random single-letter words where the bigram "a b" is always followed by "c"."""
    rng, letters = random.Random(seed), []
    for _ in range(rng.randrange(40)):
        letters.append("c" if letters[-2:] == ["a", "b"] else rng.choice("aabbcde"))
    return " ".join(letters)


TRAINING_ROWS = [
    *(
        (n, f"The cat sat on mat{n % 3} rare{n} thrice{n % 20} then{n % 20}")
        for n in range(60)
    ),
    *((1000 + n, generate_markov_text(n)) for n in range(400)),
    *EDGE_CASE_ROWS,
]
SCORING_ROWS = [
    (100, "the CAT sat on mat1"),
    (101, "mat1 on sat cat the"),
    (102, "new rare7 new thrice4 then4"),
    *((200 + n, "unseen " * 500 + generate_markov_text(-n)) for n in range(30)),
    *TRAINING_ROWS[::7],
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def plain():
    return ReferenceTreeModel(text for _, text in TRAINING_ROWS)


@pytest.mark.parametrize("history", ["", "a", "a b", "d a b", "new b", "cat sat on"])
def test_reference_probabilities_are_positive_and_sum_to_one(plain, history):
    probs = [
        plain.probability(tuple(words(history)), token)
        for token in [*plain.counts, "new"]
    ]
    assert min(probs) > 0 and sum(probs) == pytest.approx(1)


@pytest.mark.parametrize(
    "division, read",
    [({}, lambda df: df), ({"listed_share": 0.01, "shard_places": 512}, lost_once)],
    ids=["roomy shards", "hot grams, unlisted words and lost tasks"],
)
def test_scores_match_reference_regardless_of_sharding(spark, plain, division, read):
    training_df = read(make_corpus(spark, TRAINING_ROWS).select("text"))
    model = fit_language_model(training_df, TreeSettings(**division))
    assert model.router.hot.empty == (not division)
    state_counts = collect_as_dict(
        model.tree.where("is_state").groupBy("depth").count(), "depth", "count"
    )
    assert state_counts == Counter(map(len, plain.states))

    scores_df = score_texts(make_corpus(spark, SCORING_ROWS), model)
    assert_same_rows(scores_df, [plain.scores(*row) for row in SCORING_ROWS])
    scores = collect_as_dict(scores_df, "doc_id", "score")
    base_scores = collect_as_dict(scores_df, "doc_id", "base_score")
    assert scores[100] > base_scores[100] > scores[101]


def test_fit_and_score_trains_only_on_rows_matching_filter(spark):
    rows = TRAINING_ROWS + SCORING_ROWS
    reference_model = ReferenceTreeModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    )
    settings = TreeSettings(listed_share=0.2, shard_places=512)
    _, scores_df = fit_and_score(
        make_corpus(spark, rows), F.col("doc_id") % 4 != 0, settings
    )
    assert_same_rows(scores_df, [reference_model.scores(*row) for row in rows])


def test_each_tree_level_is_shuffled_by_context_once(
    spark, monkeypatch, capsys, many_keys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    fit_language_model(
        make_corpus(spark, TRAINING_ROWS), TreeSettings(max_context=2, shard_places=512)
    )
    plans = capsys.readouterr().out
    # Each level has one join and the second level has an extra one. Each join shuffles both sides.
    assert plans.count("Exchange hashpartitioning(context") == 4
    assert plans.count("Exchange hashpartitioning(suffix") == 2


def test_scores_hot_contexts_and_edge_case_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("paylens.execution.MAX_BROADCAST_ROWS", 0)
    rows = [*TRAINING_ROWS, *EDGE_CASE_ROWS, *EDGE_CASE_ROWS]
    model, scores_df = fit_and_score(
        make_corpus(spark, rows), F.lit(True), TreeSettings(shard_places=512)
    )
    assert not model.router.hot.empty
    reference_model = ReferenceTreeModel(text for _, text in rows)
    assert_same_rows(scores_df, [reference_model.scores(*row) for row in rows])


@given(st.integers(1, 5), st.lists(st.integers(0, 19)))
def test_take_windows_matches_numpy_indexing(width, indices):
    windows = grams.sliding_windows(np.arange(-10, 10), width)
    indices = np.array(indices, np.intp)
    assert np.array_equal(grams.take_windows(windows, indices), windows[indices])


def test_high_frequency_token_does_not_skew_routing():
    tokens = np.random.default_rng(0).integers(10, 1000, 30_000)
    tokens[::3] = 5
    windows = grams.sliding_windows(tokens, 4)
    routes = grams.GramRouter(
        4, 1000, pd.Index(grams.gram_keys(windows)[0, :1])
    ).routes(windows)
    assert (
        len(routes) == len(tokens)
        and np.unique(routes, return_counts=True)[1].max() < 100
    )


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**21) | st.integers(65_533, 65_537)), min_size=1
    )
)
def test_symbol_packing_round_trip(rows):
    symbols = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, rows)))
    unpacked = grams.unpack(
        pa.table(list(grams.pack_symbols(symbols, offsets)), ["codes", "escaped"])
    )
    assert [array.tolist() for array in unpacked] == [
        symbols.tolist(),
        offsets.tolist(),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    held_out_df = queries.language_model_scores(spark, medium_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > score > base_score
