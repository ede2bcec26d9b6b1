import numpy as np
import pytest

from paylens.models import binned_forest, forest
from paylens.models.forest import RandomForest
from paylens.operators.features import FeatureSpec
from tests.support import assert_same_rows, column

SPEC = FeatureSpec(label="y", numbers=("x",), classes=("kind",), flags={"on": "on"})


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(forest, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(binned_forest, "_ROWS_PER_BLOCK", 700)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(2_000).selectExpr(
        "nullif(double(id % 41), 7) AS x",
        "nullif(string(id % 13), '5') AS kind",
        "int(id % 2) AS on",
        "sqrt(id % 41) * (id % 13) + 3 * (id % 2) + sin(id) AS y",
    )


def test_tree_with_fixed_bootstrap_weights_matches_mllib(
    rows, as_if_large, monkeypatch
):
    learner = forest.RandomForestRegressor(numTrees=1, maxDepth=9, bootstrap=False)
    references = forest.grow_to_depths(learner, rows, SPEC, rows.columns, [3, 9])
    monkeypatch.setattr(
        binned_forest,
        "poisson_draws",
        lambda _: lambda keys: np.tile([1, 3], (len(keys), 1)),
    )
    for actual, expected in zip(
        RandomForest(trees=2).fit_depths(rows, SPEC, [3, 9]), references
    ):
        predictions = [
            column(model.transform(rows), "prediction") for model in (actual, expected)
        ]
        assert predictions[0] == pytest.approx(predictions[1], abs=1e-9)


def test_binned_forest_is_independent_of_partitioning_and_batching(
    rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(forest, "grow_to_depths", None)
    learner = RandomForest(trees=5, max_depth=2)
    expected = learner.fit(rows, SPEC).transform(rows)
    monkeypatch.setattr(binned_forest, "_ROWS_PER_BLOCK", 1_000)
    monkeypatch.setattr(binned_forest, "_TREES_AT_ONCE", 3)
    assert_same_rows(learner.fit(rows.repartition(7), SPEC).transform(rows), expected)


def test_duplicate_rows_are_bootstrapped_before_aggregation(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(binned_forest, "_TREES_AT_ONCE", 150)
    df = spark.range(2_000).selectExpr("'a' AS kind", "double(id % 2) AS y")
    model = RandomForest(trees=400, max_depth=1).fit(
        df, FeatureSpec("y", classes=("kind",))
    )
    means = np.concatenate(model.predictor.leaves) * 400
    assert len(set(means)) > 380
    assert means.std() == pytest.approx(0.5 / np.sqrt(2_000), rel=0.12)
