"""Pack boolean values into bitmasks, which are cheaper to shuffle and group by."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.sql import combine_balanced

WORD_BITS = 63


def chunk_by_word_size(names: list[str]) -> list[list[str]]:
    """Split names into chunks of at most ``WORD_BITS``. Always returns at least one chunk."""
    return [
        names[start : start + WORD_BITS]
        for start in range(0, len(names) or 1, WORD_BITS)
    ]


def pack_bits(conditions: Sequence[str]) -> Column:
    """Return a bigint bitmask in which bit i is set if SQL condition i is true."""
    bits = [
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    ]
    return F.expr(combine_balanced("|", bits or ["0L"]))
