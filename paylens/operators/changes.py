"""Change data capture (CDC) between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with a ``change_type`` of insert, update or delete.

    ``columns`` are compared with exact, null-safe equality. Deletes carry the old values.
    """
    before_df = old_df.select(key, F.struct(*columns).alias("before"))
    after_df = new_df.select(key, F.struct(*columns).alias("after"))
    change_type = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .otherwise("update")
    )
    return (
        before_df.join(after_df, key, "full")
        .filter(~F.equal_null("before", "after"))
        .select(
            key,
            change_type.alias("change_type"),
            F.coalesce("after", "before").alias("row"),
        )
        .select(key, "change_type", "row.*")
    )


def apply_changes(old_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes from :func:`find_changes` and return the new snapshot."""
    unchanged_df = old_df.join(changes_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(
        changes_df.filter("change_type != 'delete'").drop("change_type")
    )
