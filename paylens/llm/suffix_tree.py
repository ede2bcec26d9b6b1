"""A distributed probabilistic suffix tree, built level by level from n-gram counts.

An n-gram of depth d is a context of d symbols plus the next symbol. A context becomes a state of
the tree if its next-symbol distribution diverges from the one its suffixes predict. A state stores
explicit probabilities for its listed symbols; all others use their inherited probability times the
state's ``backoff``.

The tree is stored as the steps of a traversal from the root to the longest matching state.
Entering a state multiplies the root probability by the backoff, and matching a listed symbol
replaces the running product with that symbol's explicit probability. In log space each step is an
additive weight for one n-gram, so a text can be scored by tasks that each hold part of the tree.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.execution import materialize_lookup_table
from paylens.llm.grams import NO_GRAM
from paylens.llm.staging import Stage

RootDistribution = Callable[[Column], Column]

_MIN_PROBABILITY_MASS = 1e-12
_LEVEL_COLUMNS = (
    "key",
    "route",
    "count",
    "context",
    "hot_context",
    "may_be_suffix",
    "inherited",
)
_STATE_COLUMNS = ("state_key", "state_route", "state_weight")


@dataclass(frozen=True)
class SmoothingSettings:
    """Parameters for count smoothing and context pruning.

    ``discount`` is subtracted from each count. The discounted mass plus ``prior`` pseudo-counts is
    redistributed according to the suffix's distribution. A context is retained if its count times
    its KL divergence from that distribution exceeds ``min_gain`` nats per listed symbol.
    """

    discount: float = 0.9
    prior: float = 20.0
    min_gain: float = 1.0


def _with_root_probability(
    bigrams_df: DataFrame, hot_grams_df: DataFrame, root_distribution: RootDistribution
) -> DataFrame:
    """Add the root probability of each bigram's last symbol as ``inherited``.

    Bigrams already carry that symbol's count, so only hot symbols need a lookup.
    """
    hot_counts_df = hot_grams_df.selectExpr("key AS suffix", "count AS hot_count")
    inherited_prob = root_distribution(F.coalesce("suffix_count", "hot_count"))
    return bigrams_df.join(hot_counts_df, "suffix", "left").withColumn(
        "inherited", inherited_prob
    )


def _with_suffix_probability(level_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    suffixes_df = parent_df.filter("may_be_suffix").selectExpr(
        "key AS suffix", "probability AS inherited"
    )
    return level_df.join(suffixes_df, "suffix")


def _as_contexts(grams_df: DataFrame) -> DataFrame:
    return grams_df.selectExpr(
        "key AS context", "route AS context_route", "count AS total"
    )


def _with_context_sums(
    level_df: DataFrame, parent_df: DataFrame, hot_grams_df: DataFrame
) -> DataFrame:
    """Add the context's count, route and per-context aggregates to each n-gram.

    A context with a route is rare enough to fit in a shard, so it is aggregated with a window that
    reuses the join's partitioning. A hot context may have an n-gram for every word, so it is
    aggregated separately and joined back to avoid sending all of its rows to one task.
    """
    aggregations = {
        "listed": F.count("*"),
        "seen": F.sum("count"),
        "covered": F.sum("inherited"),
        "surprise": F.sum(F.expr("count * ln(count / inherited)")),
        "first_key": F.min("key"),
    }
    unskewed_df = level_df.filter("NOT hot_context").join(
        _as_contexts(parent_df), "context"
    )
    window_cols = {
        name: value.over(Window.partitionBy("context"))
        for name, value in aggregations.items()
    }

    skewed_df = level_df.filter("hot_context")
    skewed_totals_df = skewed_df.groupBy("context").agg(
        *[value.alias(name) for name, value in aggregations.items()]
    )
    hot_contexts_df = materialize_lookup_table(
        skewed_totals_df.join(_as_contexts(hot_grams_df), "context")
    )
    return unskewed_df.withColumns(window_cols).unionByName(
        skewed_df.join(hot_contexts_df, "context")
    )


def _with_state_backoff(
    level_df: DataFrame,
    parent_df: DataFrame,
    hot_grams_df: DataFrame,
    smoothing: SmoothingSettings,
) -> DataFrame:
    """Add ``mass``, ``spread`` and ``backoff``, null unless the context passes the divergence test.

    The test groups all unlisted symbols into a single bucket.
    """
    total, covered = F.col("total"), F.col("covered")
    unlisted_count = total - F.col("seen")
    unlisted_prob = F.greatest(1 - covered, F.lit(_MIN_PROBABILITY_MASS))
    gain = F.col("surprise") - F.col("seen") * F.ln(total)
    gain += unlisted_count * F.ln(
        F.greatest(unlisted_count, F.lit(1)) / (total * unlisted_prob)
    )
    mass = F.when(gain > smoothing.min_gain * F.col("listed"), total + smoothing.prior)
    interpolation_weight = (
        smoothing.prior + smoothing.discount * F.col("listed")
    ) / F.col("mass")
    backoff = interpolation_weight + unlisted_count / (F.col("mass") * unlisted_prob)
    context_stats_df = _with_context_sums(level_df, parent_df, hot_grams_df).withColumn(
        "mass", mass
    )
    return context_stats_df.withColumns(
        {"spread": interpolation_weight, "backoff": backoff}
    )


def _apply_smoothing(level_df: DataFrame, smoothing: SmoothingSettings) -> DataFrame:
    """Compute each n-gram's ``probability`` and ``weight``. The weight is null outside a state.

    The first n-gram of each state also carries that state's key, route and weight.
    """
    inherited_prob = F.col("inherited")
    smoothed_prob = (F.col("count") - smoothing.discount) / F.col("mass") + F.col(
        "spread"
    ) * inherited_prob
    is_first = F.isnotnull("mass") & (F.col("key") == F.col("first_key"))
    return level_df.select(
        "key",
        "route",
        "count",
        "may_be_suffix",
        F.coalesce(smoothed_prob, inherited_prob).alias("probability"),
        F.log10(smoothed_prob / (inherited_prob * F.col("backoff"))).alias("weight"),
        F.when(is_first, F.col("context")).alias("state_key"),
        F.when(is_first, F.col("context_route")).alias("state_route"),
        F.when(is_first, F.log10("backoff")).alias("state_weight"),
    )


def build_suffix_tree(
    grams_df: DataFrame,
    root_distribution: RootDistribution,
    max_depth: int,
    smoothing: SmoothingSettings,
    stage: Stage,
) -> DataFrame:
    """Build the tree's steps: ``depth``, ``is_state``, ``key``, ``route`` and a log10 ``weight``.

    ``grams_df`` is the output of ``count_grams``, and ``root_distribution`` maps a symbol's count
    to its unigram probability. A context may be retained even if its suffix is pruned.
    """
    hot_grams_df = materialize_lookup_table(
        grams_df.filter(F.col("route") == NO_GRAM).select("key", "route", "count")
    )
    parent_df = grams_df.filter("depth = 0")
    step_dfs = []
    for depth in range(1, max_depth + 1):
        level_grams_df = grams_df.filter(F.col("depth") == depth)
        if depth == 1:
            level_grams_df = _with_root_probability(
                level_grams_df, hot_grams_df, root_distribution
            )
        else:
            level_grams_df = _with_suffix_probability(level_grams_df, parent_df)
        level_df = stage(level_grams_df.select(*_LEVEL_COLUMNS))
        parent_df = stage(
            _apply_smoothing(
                _with_state_backoff(level_df, parent_df, hot_grams_df, smoothing),
                smoothing,
            )
        )
        state_steps_df = parent_df.select(F.lit(depth), F.lit(True), *_STATE_COLUMNS)
        symbol_steps_df = parent_df.select(
            F.lit(depth), F.lit(False), "key", "route", "weight"
        )
        step_dfs += [
            state_steps_df.filter("state_key IS NOT NULL"),
            symbol_steps_df.filter("weight IS NOT NULL"),
        ]
    return reduce(DataFrame.union, step_dfs).toDF(
        "depth", "is_state", "key", "route", "weight"
    )
