"""Numeric column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.domain import INR_PER_LPA
from paylens.functions.sql import quote_identifier, number_literal

BUCKETS_PER_OCTAVE = 64
_OCTAVES_BELOW_ONE = 1075
MAX_MAGNITUDE_BUCKETS = 4 * _OCTAVES_BELOW_ONE * BUCKETS_PER_OCTAVE


def is_finite(column: str) -> Column:
    """Return false for NaN and infinities, null for null. Uses a range for predicate pushdown."""
    column_sql = quote_identifier(column)
    return F.expr(f"{column_sql} > double('-inf') AND {column_sql} < double('inf')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return F.when(is_finite(column), F.col(column))


def to_lpa(rupees: Column | str) -> Column:
    """Convert rupees to lakhs per annum."""
    return F.try_divide(rupees, F.lit(float(INR_PER_LPA)))


def grid_point(index_column: str, low: str, high: str, num_points: int) -> Column:
    """Return a point's position on an evenly spaced grid that includes both endpoints exactly."""
    index, start, end = (quote_identifier(name) for name in (index_column, low, high))
    last_index = num_points - 1
    return F.expr(
        f"if({index} = {last_index}, {end}, {start} + {index} * ({end} - {start}) / {last_index})"
    )


def bucket_index(column: str, edges: Sequence[float]) -> Column:
    """Count the sorted ``edges`` at or below the value using binary search. Null maps to 0."""
    column_sql = quote_identifier(column)

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{column_sql} >= {number_literal(edges[mid])}"
        return f"if({condition}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return F.expr(build_search_sql(0, len(edges)))


def magnitude_bucket(column: str, per_octave: float = BUCKETS_PER_OCTAVE) -> Column:
    """Return an order-preserving bucket index on a logarithmic scale.

    The scale covers every finite double, so no data scan is needed. By default there are fewer
    than ``MAX_MAGNITUDE_BUCKETS`` buckets, each about one percent wide.
    """
    column_sql = quote_identifier(column)
    unsigned_bucket = f"ceil((log2(abs({column_sql})) + {_OCTAVES_BELOW_ONE}) * {number_literal(per_octave)})"
    return F.expr(
        f"if({column_sql} = 0, 0, bigint(signum({column_sql})) * {unsigned_bucket})"
    )
