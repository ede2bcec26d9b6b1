from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from paylens.operators import distributions, tokens, trends
from tests.support import (
    assert_same_rows,
    brute_force_density,
    column,
    collect_as_dict,
    table,
)


def numbers(spark, values):
    return table(spark, "x double", [float(value) for value in values])


def test_histogram_keeps_empty_bins_and_last_bin_includes_upper_edge(spark):
    actual = distributions.histogram(numbers(spark, [0, 1, 9, np.nan]), "x", bins=3)
    assert_same_rows(actual, [(0, 0.0, 3.0, 2), (1, 3.0, 6.0, 0), (2, 6.0, 9.0, 1)])


def test_histogram_of_constant_column_spans_one_unit(spark):
    actual = distributions.histogram(numbers(spark, [50, 50]), "x", bins=2, unit=10)
    assert_same_rows(actual, [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 2)])


def test_histogram_bins_boundary_values_with_exact_arithmetic(spark):
    edges = np.linspace(0.1, 7.3, 31)
    values = [*edges, *np.nextafter(edges[1:], 0), *np.nextafter(edges[:-1], 99)]
    low, high = Fraction(0.1), Fraction(7.3)
    expected = Counter(
        min(int((Fraction(v) - low) * 30 / (high - low)), 29) for v in values
    )
    actual = distributions.histogram(numbers(spark, values), "x")
    assert collect_as_dict(actual, "bin_no", "row_count") == expected


@pytest.mark.parametrize("bins_per_bandwidth", [None, 64])
def test_density_matches_brute_force_kde(spark, bins_per_bandwidth):
    rng = np.random.default_rng(5)
    groups = {
        "skewed": rng.lognormal(2, 1, 3_000),
        "outliers": np.concatenate([rng.normal(10, 1, 3_000), [-4_000, 9_000]]),
        "pair": np.array([1.0, 2.0]),
    }
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [
        ("flat", 1.0)
    ] * 2
    rows = table(spark, "g string, x double", rows)
    curves = distributions.density_curve(
        rows, "x", ["g"], bins_per_bandwidth=bins_per_bandwidth
    )
    curves = curves.orderBy("point_no").toPandas()
    assert set(curves.g) == set(groups)
    for group, curve in curves.groupby("g"):
        expected = brute_force_density(groups[group])
        tolerance = 0.002 * expected.max() if bins_per_bandwidth else 1e-22
        assert curve.density.to_numpy() == pytest.approx(
            expected, rel=1e-9, abs=tolerance
        )


def test_whiskers_are_clamped_to_quartiles_and_fences_are_inclusive(spark):
    groups = {"far": [1, 2, 3, 10], "on fence": [-1, 2, 3, 4, 7], "single": [5]}
    df = table(
        spark, "g string, x double", [(g, float(x)) for g in groups for x in groups[g]]
    )
    fences = distributions.box_fences(df, ["g"], "x")
    expected = [
        ("far", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1),
        ("on fence", 5, 2.0, 3.0, 4.0, -1.0, 7.0, 0),
        ("single", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
    ]
    assert_same_rows(distributions.box_stats(df, ["g"], "x", fences), expected)
    outliers = distributions.box_outliers(df, ["g"], "x", fences)
    assert_same_rows(outliers, [("far", 10.0, "high", 9.25)])


def test_linear_fit_requires_two_distinct_x_values(spark):
    groups = {
        "line": [(1, 2), (2, 4), (3, 7)],
        "level": [(1, 5), (2, 5)],
        "upright": [(1, 1), (1, 2)],
    }
    rows = [(g, float(x), float(y)) for g in groups for x, y in groups[g]]
    lines = trends.fit_lines(
        table(spark, "g string, a double, b double", rows), "a", "b", ["g"]
    )
    expected = [
        ("line", 2.5, -2 / 3, 75 / 76),
        ("level", 0.0, 5.0, 1.0),
        ("upright", *[None] * 3),
    ]
    assert_same_rows(lines.select("g", "slope", "intercept", "r2"), expected)


@pytest.mark.parametrize("count", [1_000, 20_000])
def test_trend_band_matches_reference_bootstrap_regardless_of_partitioning(
    spark, count
):
    rng = np.random.default_rng(6)
    x = np.append(rng.gamma(2, 3, count - 1), 99)
    y = np.sqrt(x) * rng.lognormal(1, 0.6, count)
    df = table(spark, "id bigint, x double, y double", list(zip(range(count), x, y)))
    band = trends.trend_band(df, "x", "y", "id").toArrow().sort_by("point_no")

    resamples = (rng.integers(count, size=count) for _ in range(3_000))
    grid = band["position"].to_numpy()
    lines = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), grid) for indices in resamples
    ]
    lower, upper = np.quantile(lines, [0.025, 0.975], axis=0)
    for name, expected in [("lower", lower), ("upper", upper)]:
        assert (np.abs(band[name].to_numpy() - expected) < 0.1 * (upper - lower)).all()
    assert_same_rows(trends.trend_band(df.repartition(7), "x", "y", "id"), band)


def test_trend_band_of_two_points_collapses_to_fitted_line(spark):
    df = table(spark, "id bigint, x double, y double", [(1, 0.0, 1.0), (2, 1.0, 3.0)])
    band = trends.trend_band(df, "x", "y", "id", points=2)
    assert_same_rows(band, [(0, 0.0, 1.0, 1.0, 1.0), (1, 1.0, 3.0, 3.0, 3.0)])


def test_frequent_tokens_finds_heavy_hitters_in_long_tailed_data(spark):
    text_expr = "concat('rare', id, ', ', if(id % 2 = 0, '', 'Go'), ',n', int(sqrt(id))) AS text"
    df = spark.range(200_000, numPartitions=6).selectExpr(text_expr)
    exact = collect_as_dict(
        tokens.token_counts(df, "text").where("mentions > 1"), "token", "mentions"
    )
    approx = tokens.frequent_tokens(df, "text", one_in=1_000).collect()
    total = 600_000
    assert {row.total_mentions for row in approx} == {total}
    assert {token for token, n in exact.items() if n >= total / 1_000} <= {
        r.token for r in approx
    }
    for token, mentions, _ in approx:
        assert exact[token] >= total / 2_000
        assert abs(mentions - exact[token]) <= total / 2_000


def test_frequent_tokens_handles_empty_input(spark):
    assert (
        column(tokens.frequent_tokens(table(spark, "text string", []), "text"), "token")
        == []
    )
