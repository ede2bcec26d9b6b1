"""Join an aggregate back to its source rows on a potentially skewed key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed_totals(
    df: DataFrame, totals_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``totals_df`` (one row per integer key) so that hot keys can be split across tasks.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. An
    aggregate is already partitioned by its key, so a no-op XOR on the key forces that shuffle.
    """
    return df.join(
        totals_df.withColumn(join_key, F.col(join_key).bitwiseXOR(0)), join_key, how
    )
