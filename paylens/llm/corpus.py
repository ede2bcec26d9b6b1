"""Document keys and helpers for joining per-document results back to a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, tag: long>"

_MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Return a non-null join key that matches only rows with the same id and text.

    Keys sort by ``doc_id``, nulls last, with ties broken by a hash of the text.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)), F.xxhash64(doc_id, "text")
    ).cast(KEY_TYPE)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_document_key(
    docs_df: DataFrame, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` by left-joining a (document key, value) table with unique keys."""
    key = unique_column_name(docs_df, f"{name}_key")
    return docs_df.join(
        lookup_df.toDF(key, name), document_key() == F.col(key), "left"
    ).drop(key)


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
