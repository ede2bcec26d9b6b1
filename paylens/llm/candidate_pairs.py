"""Candidate pair generation from LSH band buckets, avoiding all-pairs comparison within buckets.

All functions identify sets by an integer ``node``. Pairs have ``left`` and ``right`` columns.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.skew import join_skewed_totals
from paylens.llm.staging import Stage


def pivot_pairs(collisions_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Pair each node with the highest-weight node across its buckets, at most one pair per node.

    When ``weight`` is a node's collision count, the pivot is the text that its neighbors are
    near-duplicates of, so these pairs alone connect almost all of a cluster of any size.
    """
    pivot_aggs = [
        F.max_by("node", "weight").alias("pivot"),
        F.max("weight").alias("weight"),
    ]
    pivots_df = (
        collisions_df.join(weights_df, "node").groupBy("bucket").agg(*pivot_aggs)
    )
    by_node = join_skewed_totals(collisions_df, pivots_df, "bucket").groupBy("node")
    return (
        by_node.agg(F.max_by("pivot", "weight"))
        .toDF("left", "right")
        .filter("left != right")
    )


def filter_unresolved_buckets(collisions_df: DataFrame) -> DataFrame:
    """Keep the rows of buckets that contain more than one ``component``."""
    is_mixed = (F.min("component") != F.max("component")).alias("mixed")
    buckets_df = collisions_df.groupBy("bucket").agg(is_mixed).filter("mixed")
    return join_skewed_totals(collisions_df, buckets_df, "bucket", "semi")


def small_bucket_pairs(collisions_df: DataFrame) -> DataFrame:
    """Return all cross-component pairs within each bucket. Bucket sizes must be bounded."""
    pairs_df = collisions_df.alias("a").join(collisions_df.alias("b"), "bucket")
    return (
        pairs_df.filter("a.component < b.component")
        .select("a.node", "b.node")
        .toDF("left", "right")
    )


def prefix_filter_pairs(
    sets_df: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    ``sets_df`` has ``node``, ``component`` and ``shingles``. With shingles sorted by ascending
    frequency, the suffixes starting at the first shared shingle must be long enough to hold the
    required overlap. Texts that only share a frequent passage are therefore never paired. For each
    shingle, members of the component where it is most frequent are not joined with each other.
    """
    num = threshold.numerator
    denom = threshold.denominator
    size = F.size("shingles").cast("long").alias("size")
    shingles_df = sets_df.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    shared_df = shingles_df.groupBy("shingle").count().filter("count > 1")
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    suffix_size = F.count("*").over(suffix_window)
    ranked_df = join_skewed_totals(shingles_df, shared_df, "shingle").withColumn(
        "room", suffix_size
    )
    prefixes_df = stage(
        ranked_df.filter(f"room * {denom} >= size * {num}").drop("count")
    )

    by_shingle = prefixes_df.groupBy("shingle", "component").count().groupBy("shingle")
    leaders_df = by_shingle.agg(
        F.expr("max_by(component, count) leader"), F.expr("count(*) n")
    )
    mixed_df = stage(
        join_skewed_totals(prefixes_df, leaders_df.filter("n > 1"), "shingle")
    )
    non_leader_df = mixed_df.filter("component != leader")
    pairs_df = non_leader_df.alias("a").join(mixed_df.alias("b"), "shingle")
    order_filter = "b.component = b.leader or a.component < b.component"
    positional_filter = (
        f"least(a.room, b.room) * {num + denom} >= (a.size + b.size) * {num}"
    )
    nodes = F.least("a.node", "b.node"), F.greatest("a.node", "b.node")
    return (
        pairs_df.filter(order_filter)
        .filter(positional_filter)
        .select(*nodes)
        .toDF("left", "right")
    )
