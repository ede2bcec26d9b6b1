import numpy as np
import pytest

from paylens.models.elastic_net import ElasticNet
from paylens.models.forest import RandomForest
from paylens.operators.features import FeatureSpec
from paylens.plans.features_sql import ENCODE_TRAINING_ROWS
from paylens.plans.training import elastic_net_coefficients
from tests.support import assert_same_rows, column, run_sql, table

SPEC = FeatureSpec(label="y", numbers=("x",))


def coordinate_descent(x, y, l1=0.28, l2=0.12):
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xy_cov = centred.T @ y / len(y)
    weights = np.zeros(len(xy_cov))
    for _ in range(500):
        for j in range(len(weights)):
            rho = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (gram[j, j] + l2)
    return [y.mean() - x.mean(axis=0) @ weights, *weights]


def test_single_feature_elastic_net_matches_closed_form(spark):
    df = table(spark, "x double, y double", [(-1.0, -10.0), (1.0, 10.0)])
    expected = {"intercept": 0, "x": (10 - 0.28) / (1 + 0.12)}
    actual = ElasticNet().fit(df, SPEC).predictor.coefficients()
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("tables", ["medium", "awkward", "bare"])
def test_elastic_net_converges_to_coordinate_descent_solution(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    encoded = run_sql(ENCODE_TRAINING_ROWS, data_dir)
    feature_matrix = np.array(encoded["features"].to_pylist())
    expected = coordinate_descent(feature_matrix, encoded["salary_inr"].to_numpy())
    actual = column(elastic_net_coefficients(spark, data_dir), "coefficient")
    assert actual == pytest.approx(expected, abs=0.5)


def test_forest_fits_step_function_regardless_of_partitioning(spark):
    df = spark.range(400).selectExpr(
        "double(id % 8) AS x", "if(x > 2, 9, 1) + id / 1e4 AS y"
    )
    forest = RandomForest(trees=5, max_depth=2)
    predictions = forest.fit(df, SPEC).transform(df)
    assert column(predictions, "prediction") == pytest.approx(column(df, "y"), abs=0.05)
    assert_same_rows(forest.fit(df.repartition(7), SPEC).transform(df), predictions)


def test_forest_distinguishes_all_form_experience_values(spark):
    # Skew the data heavily towards low experience, as in the survey.
    df = spark.range(6_000).selectExpr(
        "floor(41 * pow(id / 6e3, 3)) / 2 AS x", "1e5 * x AS y"
    )
    predictions = (
        RandomForest(trees=3).fit(df, SPEC).transform(df.distinct()).toPandas()
    )
    assert len(predictions) == 41
    assert predictions.prediction.tolist() == pytest.approx(predictions.y.tolist())


def test_bootstrap_samples_rows_with_identical_features_independently(spark):
    df = spark.range(2_000).selectExpr("0D AS x", "double(id % 2) AS y")
    forest = RandomForest(trees=400, max_depth=1).fit(df, SPEC).predictor
    means = np.concatenate(forest.leaves) * 400
    assert len(set(means)) > 380
    assert means.std() == pytest.approx(0.5 / np.sqrt(2_000), rel=0.12)
