from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paylens.models import scoring
from paylens.models.boosting import BoostedTrees
from paylens.operators.condensing import condensed, condensed_r2
from paylens.operators.encoding import Encoding
from paylens.operators.features import FeatureSpec
from paylens.operators.metrics import regression_metrics
from tests.support import assert_same_rows

SPEC = FeatureSpec(label="y", numbers=("x",), classes=("kind",), flags={"on": "flag"})


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3_000).selectExpr(
        "double(nullif(least(id % 11, 4), 2)) AS x",
        "nullif(string(id % 3), '0') AS kind",
        "int(id % 2) AS flag",
        "if(kind = '2', 0.1, nvl(x, 9) * flag + sin(id)) AS y",
    )


def test_condensing_preserves_encoding_model_and_metrics(rows):
    learner = BoostedTrees(rounds=6)
    prediction = F.expr("nvl(x, 0) / 2")
    model = learner.fit(rows, SPEC)
    with condensed(rows, SPEC) as (inputs, weighted_spec):
        assert inputs.count() == 5 * 3 * 2
        encoding = Encoding.fit(inputs, weighted_spec)
        assert replace(encoding, scales={}) == replace(model.encoding, scales={})
        assert encoding.scales["x"] == pytest.approx(
            model.encoding.scales["x"], rel=1e-9
        )
        assert_same_rows(
            learner.fit(inputs, weighted_spec).transform(rows), model.transform(rows)
        )
        assert_same_rows(
            scoring.loss_by_round(inputs, [model.predictor], weighted_spec),
            scoring.loss_by_round(rows, [model.predictor], SPEC),
        )
        expected = regression_metrics(
            rows.withColumn("p", prediction), "y", "p", ["kind"]
        )
        assert_same_rows(
            condensed_r2(
                inputs.withColumn("prediction", prediction), weighted_spec, ["kind"]
            ),
            expected.select("kind", "row_count", "r2"),
        )


def test_two_stage_condensing_preserves_weights_means_and_variances(rows):
    split_df = rows.withColumn("half", F.expr("y > 1"))
    with condensed(rows, SPEC) as (expected, _), condensed(
        split_df, SPEC, ["half"]
    ) as first_stage:
        with condensed(*first_stage) as (actual, _):
            assert_same_rows(actual, expected)


def test_condensing_preserves_more_than_64_flags(spark):
    flags = {f"f{i}": f"f{i}" for i in range(70)}
    df = spark.range(70).selectExpr(
        "double(id) AS y", *[f"int(id = {f[1:]}) {f}" for f in flags]
    )
    with condensed(df, FeatureSpec(label="y", flags=flags)) as (inputs, _):
        assert_same_rows(inputs.select(*df.columns), df)
