import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylens.models import binned_boosting, boosting, scoring
from paylens.models.boosting import BoostedTrees
from paylens.models.comparison import evaluate, fit_and_evaluate
from paylens.operators.features import REPORT_FEATURES, FeatureSpec
from paylens.operators.sampling import train_rows
from paylens.plans import training
from paylens.plans.inputs import load_training_data
from tests.support import assert_same_rows, column, table

FLAGS = {f"f{i}": f"f{i}" for i in range(4)}
SPEC = FeatureSpec(label="y", numbers=("x",), classes=("kind",), flags=FLAGS)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({name: rng.integers(2, size=900) for name in FLAGS})
    pdf["x"] = rng.choice([-1.0, 0.0, 2.5, 40.0], len(pdf))
    pdf["kind"] = rng.choice(["a", "b", "c", None], len(pdf))
    pdf.iloc[:300] = pdf.iloc[0]
    signal = np.sqrt(pdf.x + 1) * (1 + (pdf.kind == "b")) + 3 * pdf.f0 * pdf.f1 - pdf.f3
    return pdf.assign(y=1e5 * (signal + rng.normal(size=len(pdf))))


def fit_reference_boosting(pdf, learner):
    """Return textbook gradient boosting predictions, trying every split on each node's rows."""
    splits = [pdf[name] == 1 for name in FLAGS]
    splits += [pdf.x > threshold for threshold in sorted(set(pdf.x))]
    splits += [pdf.kind == kind for kind in "abc"]
    splits, prediction = [mask.to_numpy() for mask in splits], np.zeros(len(pdf))

    def fit_tree(residual):
        def mean(mask):
            return residual[mask].mean() if mask.any() else 0

        def find_best_split(node):
            return max(
                splits,
                key=lambda s: sum(mean(n) ** 2 * n.sum() for n in split(node, s)),
            )

        def split(node, condition):
            return node & condition, node & ~condition

        nodes = [np.ones(len(pdf), bool)]
        for _ in range(learner.max_depth):
            nodes = [
                child for node in nodes for child in split(node, find_best_split(node))
            ]
        return sum(node * mean(node) for node in nodes)

    for step_size in [1, *[learner.learning_rate] * (learner.rounds - 1)]:
        prediction += step_size * fit_tree(pdf.y.to_numpy() - prediction)
    return prediction


def test_boosting_on_condensed_rows_matches_reference(spark, frame):
    df = spark.createDataFrame(frame)
    gbt = BoostedTrees(rounds=8, learning_rate=0.3, max_depth=3)
    scored_df = gbt.fit(df.repartition(3), SPEC).transform(df)
    assert column(scored_df, "prediction") == pytest.approx(
        fit_reference_boosting(frame, gbt), rel=1e-9
    )


def test_shorter_ensemble_is_prefix_of_longer_regardless_of_partitioning(spark, frame):
    df = spark.createDataFrame(frame)
    short_model = BoostedTrees(rounds=5, max_depth=4).fit(df.coalesce(1), SPEC)
    long_model = BoostedTrees(rounds=12, max_depth=4).fit(df.repartition(5), SPEC)
    preds = scoring.predictions(
        [short_model.predictor, long_model.predictor.first_trees(5)], SPEC
    )
    assert np.allclose(*np.transpose(column(df.select(preds.alias("both")), "both")))

    losses = column(
        scoring.loss_by_round(df, [long_model.predictor], SPEC).orderBy("tree_no"),
        "rmse",
    )
    assert len(losses) == 12 and losses == sorted(losses, reverse=True)
    assert losses[-1] == pytest.approx(evaluate(long_model, df, SPEC).rmse)


@pytest.mark.parametrize("other", ["education_level = 'PhD'", "has_docker = 1"])
def test_learns_pairwise_interactions_among_all_features(spark, medium_dir, other):
    label = F.expr(f"if((location IN ('Pune', 'Mumbai')) = ({other}), 2e6, 1e6)")
    df = load_training_data(spark, medium_dir).rows.withColumn("salary_inr", label)
    assert len(REPORT_FEATURES.columns) == 19
    assert fit_and_evaluate(df, BoostedTrees(rounds=10)).r2 > 0.95


def test_null_numeric_feature_is_handled_consistently_in_fit_and_transform(spark):
    df = table(
        spark, "x double, y double", [(None, 9.0), (-5.0, 1.0), (0.0, 2.0), (5.0, 3.0)]
    )
    model = BoostedTrees(rounds=1).fit(df, FeatureSpec(label="y", numbers=("x",)))
    assert column(model.transform(df), "prediction") == column(df, "y")


def test_fits_single_row_with_null_features_and_rejects_empty_input(spark):
    spec = FeatureSpec(label="y", numbers=("x",), classes=("kind",))
    df = table(spark, "x double, kind string, y double", [(None, None, 7.0)])
    assert column(BoostedTrees(rounds=3).fit(df, spec).transform(df), "prediction") == [
        7.0
    ]
    with pytest.raises(ValueError, match="no rows"):
        BoostedTrees().fit(df.limit(0), spec)


def test_loss_curve_scores_each_distinct_input_once(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "double(id % 5) AS experience_years",
        *[f"string(id % 2) AS {name}" for name in REPORT_FEATURES.classes],
        *[f"0 AS {name}" for name in REPORT_FEATURES.flags.values()],
        "1e5 * (id % 10 + sin(id)) AS salary_inr",
    )
    gbt = BoostedTrees(rounds=3, max_depth=2)
    expected = scoring.loss_by_round(df, [gbt.fit(df).predictor], REPORT_FEATURES)
    monkeypatch.setattr(training, "clean_features", lambda *_: df)
    monkeypatch.setattr(training, "SLOW_BOOSTED_TREES", gbt)
    loss_by_round = scoring.loss_by_round
    scored_counts = []

    def count_and_score(input_df, *args):
        scored_counts.append(input_df.count())
        return loss_by_round(input_df, *args)

    monkeypatch.setattr(scoring, "loss_by_round", count_and_score)
    assert_same_rows(
        training.boosting_loss_curve(spark, ""), expected.select("tree_no", "rmse")
    )
    assert scored_counts == [10]


def fit_in_large_data_mode(monkeypatch, learner, *args):
    monkeypatch.setattr(boosting, "MIN_BINNED_INPUTS", 1)
    monkeypatch.setattr(boosting, "grow_trees", None)
    monkeypatch.setattr("paylens.models.binned_boosting._ROWS_PER_TASK", 100)
    return learner.fit(*args)


def test_binned_boosting_matches_reference(spark, frame, monkeypatch):
    df = spark.createDataFrame(frame)
    gbt = BoostedTrees(rounds=8, learning_rate=0.3, max_depth=3)
    scored_df = fit_in_large_data_mode(monkeypatch, gbt, df, SPEC).transform(df)
    assert column(scored_df, "prediction") == pytest.approx(
        fit_reference_boosting(frame, gbt), rel=1e-9
    )


def test_binned_boosting_matches_mllib_thresholds_and_deep_trees(
    spark, medium_dir, monkeypatch
):
    df = train_rows(load_training_data(spark, medium_dir).rows)
    gbt = BoostedTrees(3, max_depth=8)
    expected = column(gbt.fit(df).transform(df), "prediction")
    scored_df = fit_in_large_data_mode(monkeypatch, gbt, df).transform(df)
    assert column(scored_df, "prediction") == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "values", [[(None, 7.0)], [(None, 9.0), (-5.0, 1.0), (1e300, 3.0)]]
)
def test_binned_boosting_handles_null_numeric_and_categorical_features(
    spark, monkeypatch, values
):
    spec = FeatureSpec(label="y", numbers=("x",), classes=("kind",))
    df = table(spark, "x double, y double", values).withColumn(
        "kind", F.lit(None).cast("string")
    )
    model = fit_in_large_data_mode(monkeypatch, BoostedTrees(rounds=2), df, spec)
    assert column(model.transform(df), "prediction") == column(df, "y")


def test_levels_below_root_aggregate_at_most_half_of_rows(spark, frame, monkeypatch):
    rows_aggregated = spark.sparkContext.accumulator(0.0)
    add_rows = binned_boosting.add_rows

    def count_and_add(histogram, codes, node, sums):
        rows_aggregated.add(sums.real.sum())
        add_rows(histogram, codes, node, sums)

    monkeypatch.setattr(binned_boosting, "add_rows", count_and_add)
    gbt = BoostedTrees(rounds=3, max_depth=5)
    fit_in_large_data_mode(monkeypatch, gbt, spark.createDataFrame(frame), SPEC)
    assert (
        1
        < rows_aggregated.value / (gbt.rounds * len(frame))
        <= 1 + (gbt.max_depth - 1) / 2
    )


def test_extreme_label_does_not_cause_precision_loss_in_other_leaves(
    spark, monkeypatch
):
    values = [(0.0, 1.0), (1.0, 2.0), (2.0, 7.0), (3.0, 9.0), (4.0, 1e30)]
    df = table(spark, "x double, y double", values)
    spec = FeatureSpec(label="y", numbers=("x",))
    model = fit_in_large_data_mode(monkeypatch, BoostedTrees(rounds=1), df, spec)
    assert column(model.transform(df), "prediction") == column(df, "y")
