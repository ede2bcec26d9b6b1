import numpy as np
import pytest

from paylens import execution
from paylens.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    exact_quantiles,
    with_cumulative_weight,
)
from tests.support import assert_same_rows, table

RNG = np.random.default_rng(4)
GROUPS = {
    "single": np.array([7.0]),
    "even": np.array([1.0, 2.0, 3.0, 10.0]),
    None: np.array([-5.0, -0.0, 0.0, 0.0, 1e-300, 1e150]),
    "hot value": np.concatenate([np.full(2_000, 5e5), RNG.lognormal(13, 0.01, 1_000)]),
    "one bucket": 1e6 + RNG.random(2_001),
    "nested": 1e6 + np.concatenate([RNG.random(900) * 1e-7, RNG.random(99)]),
    "whole numbers": np.append(1e6 + RNG.integers(4, size=500), 1e6 + 1.5),
    "signed": RNG.normal(0, 1, 1_000),
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (group, float(value)) for group, values in GROUPS.items() for value in values
    ]
    rows += [("even", None), ("even", np.nan), ("even", np.inf), ("nothing", None)]
    return table(spark, "g string, x double", rows).repartition(3)


@pytest.mark.parametrize("max_sorted", [1_000_000, 5])
@pytest.mark.parametrize("max_broadcast_rows", [100_000, 2])
def test_exact_quantiles_match_numpy(
    values, monkeypatch, max_sorted, max_broadcast_rows
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    probabilities = {"least": 0.0, **QUARTILES, "most": 1.0}
    actual = exact_quantiles(values, ["g"], "x", probabilities, max_sorted).collect()
    assert len(actual) == len(GROUPS)
    for row in actual:
        expected = np.quantile(GROUPS[row.g], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-15, abs=0
        )
        assert row.row_count == len(GROUPS[row.g])
        assert row.mean == pytest.approx(GROUPS[row.g].mean())


def test_approx_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "double(id * 7919 % 200000) AS x"
    )
    (actual,) = approx_quantiles(df, [], "x", QUARTILES).collect()
    for name, probability in QUARTILES.items():
        assert abs(actual[name] - probability * 200_000) <= 0.00025 * 200_000 + 1


def test_cumulative_weight_handles_groups_spanning_partitions(spark):
    rows = [(None if x % 10 else "rare", x, x % 3) for x in range(1_000)]
    actual = with_cumulative_weight(
        table(spark, "g string, x int, weight int", rows), ["g"], ["x"]
    )

    def sum_below(group, upper_bound):
        return sum(w for g, x, w in rows if g == group and x < upper_bound)

    assert_same_rows(
        actual, [(g, x, w, sum_below(g, x), sum_below(g, 1_000)) for g, x, w in rows]
    )
