"""Least-squares lines and their bootstrap confidence bands."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.domain import SEED
from paylens.execution import join_group_summary, materialize_lookup_table, spread
from paylens.functions.numbers import grid_point, is_finite
from paylens.operators.sampling import poisson_draws

_MOMENTS = ("n", "sx", "sy", "sxx", "sxy")
_DRAWS_PER_BATCH = 1 << 17


def _select_xy(df: DataFrame, x: str, y: str, *extra_cols: str) -> DataFrame:
    """Select columns as ``x`` and ``y``, nulling pairs with a non-finite value so fits skip them."""
    both_finite = is_finite(x) & is_finite(y)
    return df.select(
        *extra_cols,
        F.when(both_finite, F.col(x)).alias("x"),
        F.when(both_finite, F.col(y)).alias("y"),
    )


def fit_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line per group and return it with the row count, means and ``x`` range.

    ``slope``, ``intercept`` and ``r2`` are null if a group has fewer than two distinct ``x`` values.
    """
    moments = (
        _select_xy(df, x, y, *by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(x) AS low"),
            F.expr("max(x) AS high"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            F.expr("if(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
            F.expr(
                "if(min(x) < max(x), if(min(y) < max(y), regr_r2(y, x), 1), NULL) AS r2"
            ),
        )
    )
    return moments.withColumn("intercept", F.expr("mean_y - slope * mean_x"))


def _evaluate_on_grid(lines: DataFrame, points: int) -> DataFrame:
    return (
        lines.withColumn("point_no", F.expr(f"explode(sequence(0, {points - 1}))"))
        .withColumn("position", grid_point("point_no", "low", "high", points))
        .withColumn("fitted", F.expr("intercept + slope * position"))
    )


def trend_line(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Evaluate the fitted line on a uniform grid over ``x``. Return no rows if no fit exists."""
    line = fit_lines(df, x, y).filter("slope IS NOT NULL")
    return _evaluate_on_grid(line, points).select(
        "point_no", "position", "fitted", "slope", "intercept"
    )


def _resampled_moments(points: DataFrame, num_resamples: int) -> DataFrame:
    """Compute moments and the ``dx`` range per partition and resample of ``(hash, dx, dy)`` rows."""
    stat_cols = [*_MOMENTS, "least_x", "greatest_x"]
    chunk_size = max(_DRAWS_PER_BATCH // num_resamples, 1)
    draw_weights = poisson_draws(range(num_resamples))

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_MOMENTS), num_resamples))
        min_dx = np.full(num_resamples, np.inf)
        max_dx = np.full(num_resamples, -np.inf)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                hashes, dx, dy = (
                    c.to_numpy() for c in batch.slice(start, chunk_size).columns
                )
                weights = draw_weights(hashes)
                sums += np.array(
                    [np.ones_like(dx), dx, dy, dx * dx, dx * dy]
                ) @ weights.astype(float)
                for row in np.flatnonzero((dx < min_dx.max()) | (dx > max_dx.min())):
                    np.minimum(min_dx, dx[row], out=min_dx, where=weights[row] > 0)
                    np.maximum(max_dx, dx[row], out=max_dx, where=weights[row] > 0)
        yield pa.record_batch(
            [np.arange(num_resamples), *sums, min_dx, max_dx], ["resample", *stat_cols]
        )

    schema = ", ".join(["resample bigint", *(f"{name} double" for name in stat_cols)])
    return points.mapInArrow(sum_moments, schema)


def trend_band(
    df: DataFrame,
    x: str,
    y: str,
    key: str,
    points: int = 100,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return the trend line with a percentile bootstrap confidence band (``lower``, ``upper``).

    Each row gets a Poisson(1) weight per resample, derived from a hash of its unique ``key``, so
    the band is independent of partitioning and row order. Each task computes partial sums for all
    resamples, and only those sums are shuffled.
    """
    line = materialize_lookup_table(fit_lines(df, x, y).filter("slope IS NOT NULL"))
    means = line.select("mean_x", "mean_y")
    centred_df = join_group_summary(
        _select_xy(df, x, y, key).dropna(), means, []
    ).select(
        F.xxhash64(F.lit("bootstrap"), F.lit(seed), key).alias("hash"),
        F.expr("x - mean_x AS dx"),
        F.expr("y - mean_y AS dy"),
    )
    bootstrap_fits = (
        _resampled_moments(spread(centred_df), num_resamples)
        .groupBy("resample")
        .agg(
            *[F.sum(name).alias(name) for name in _MOMENTS],
            F.min("least_x").alias("least_x"),
            F.max("greatest_x").alias("greatest_x"),
        )
        .filter("least_x < greatest_x")
        .selectExpr(
            "sx / n AS shift_x",
            "sy / n AS shift_y",
            "try_divide(sxy - sx * sy / n, sxx - sx * sx / n) AS refit_slope",
        )
    )
    prediction = F.expr(
        "mean_y + shift_y + refit_slope * (position - mean_x - shift_x)"
    )
    return (
        _evaluate_on_grid(join_group_summary(bootstrap_fits, line, []), points)
        .groupBy("point_no", "position", "fitted")
        .agg(
            F.percentile(
                prediction, [(1 - confidence) / 2, (1 + confidence) / 2]
            ).alias("ends")
        )
        .selectExpr(
            "point_no", "position", "fitted", "ends[0] AS lower", "ends[1] AS upper"
        )
    )
