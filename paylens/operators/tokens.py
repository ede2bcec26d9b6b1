"""Case-sensitive token counts for comma-separated text, including duplicate and empty tokens."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.execution import create_local_table
from paylens.functions.sql import quote_identifier, text_literal
from paylens.functions.text import split_on_commas

_SKETCH_MERGE_GROUPS = 256


def _explode_tokens(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(F.explode(split_on_commas(text_col)).alias("token"))


def token_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Return the exact number of occurrences of each token as ``mentions``."""
    return (
        _explode_tokens(df, text_col)
        .groupBy("token")
        .agg(F.count("*").alias("mentions"))
    )


def frequent_tokens(df: DataFrame, text_col: str, one_in: int = 1_000) -> DataFrame:
    """Find tokens with a relative frequency of at least ``1 / one_in`` using fixed-size sketches.

    There are no false negatives. ``mentions`` may overcount by less than half of that threshold,
    and ``total_mentions`` is exact. Only sketches are shuffled, and they are merged in two stages.
    """
    # A frequent-items sketch of m slots tracks 0.75 m items and overcounts by at most 3.5 N / m.
    max_items_tracked = math.ceil(0.75 * 3.5 * 2 * one_in)
    tokens = _explode_tokens(df, text_col).withColumn(
        "merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    )
    # Spark cannot merge zero sketches; a null token guarantees one without affecting the counts.
    null_token_df = create_local_table(
        df.sparkSession, [{"merger": 0}], "token string, merger int"
    )
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        tokens.union(null_token_df)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {max_items_tracked}) AS sketch"),
            F.expr("count(token) AS mentions"),
        )
        .agg(
            F.expr(f"{combine_sql} AS sketch"),
            F.expr("sum(mentions) AS total_mentions"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (token, mentions)",
            "total_mentions",
        )
        .filter(f"token IS NOT NULL AND mentions * {one_in} >= total_mentions")
    )


def top_tokens(
    df: DataFrame, by: str, text_col: str, value_col: str, top: int = 10
) -> DataFrame:
    """Return each group's most frequent tokens, with their row count and mean ``value_col``."""
    # For rows with duplicate tokens, prepend the deduplicated tokens to the full list so that a
    # single aggregation can count both rows and mentions.
    exploded_df = (
        df.select(by, value_col, split_on_commas(text_col).alias("tokens"))
        .withColumn("once", F.array_distinct("tokens"))
        .withColumn("lead", F.expr("if(size(once) < size(tokens), size(once), 0)"))
        .selectExpr(
            "*",
            "posexplode(if(lead > 0, concat(once, tokens), tokens)) AS (pos, token)",
        )
    )
    rank_window = Window.partitionBy(by).orderBy(F.desc("mentions"), "token")
    return (
        exploded_df.groupBy(by, "token")
        .agg(
            F.expr("count_if(pos >= lead) AS mentions"),
            F.expr("count_if(pos < size(once)) AS row_count"),
            F.expr(
                f"avg({quote_identifier(value_col)}) FILTER (WHERE pos < size(once)) AS mean"
            ),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top)
    )


def substring_mismatches(
    df: DataFrame, text_col: str, terms: Sequence[str]
) -> DataFrame:
    """Count rows where each term matches as a case-insensitive substring but not an exact token.

    ``top_token`` is the token causing the most mismatches, such as ``JavaScript`` for ``Java``.
    """
    terms_df = create_local_table(
        df.sparkSession, [{"term": term} for term in terms], "term string"
    )
    term_pairs_sql = ", ".join(
        f"({text_literal(term)}, {text_literal(term.lower())})" for term in terms
    )
    # Count each matching row once under a null token, and once per token that causes a mismatch.
    match_counts = (
        df.select(
            F.lower(text_col).alias("lowered"),
            split_on_commas(text_col).alias("tokens"),
        )
        .selectExpr(
            "lowered", "array_append(array_distinct(tokens), string(NULL)) AS tokens"
        )
        .selectExpr("*", f"inline(array({term_pairs_sql})) AS (term, needle)")
        .filter("contains(lowered, needle)")
        .selectExpr("*", "array_contains(tokens, term) IS TRUE AS exact")
        .selectExpr("*", "explode(if(exact, array(NULL), tokens)) AS token")
        .filter("token IS NULL OR contains(lower(token), needle)")
        .groupBy("term", "token")
        .agg(F.expr("count(*) AS row_count"), F.expr("count_if(exact) AS exact_rows"))
    )
    return (
        match_counts.unionByName(terms_df, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.expr(
                "coalesce(sum(row_count) FILTER (WHERE token IS NULL), 0) AS substring_rows"
            ),
            F.expr("coalesce(sum(exact_rows), 0) AS exact_rows"),
            F.expr(
                "min(struct(-row_count AS rarity, token)) FILTER (WHERE token IS NOT NULL) top"
            ),
        )
        .selectExpr(
            "term",
            "substring_rows",
            "exact_rows",
            "substring_rows - exact_rows AS mismatch_rows",
            "top.token AS top_token",
            "coalesce(-top.rarity, 0) AS top_token_rows",
        )
    )
