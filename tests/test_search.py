from unittest.mock import Mock

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from paylens.models import boosting, forest
from paylens.models.boosting import BoostedTrees
from paylens.models.comparison import evaluate
from paylens.models.elastic_net import ElasticNet
from paylens.models.forest import RandomForest
from paylens.models.search import (
    BASELINE_SPACES,
    STANDARD_SPACES,
    Search,
    SearchSpace,
    folds_of,
    tune,
)
from paylens.operators.features import FeatureSpec
from paylens.operators.sampling import HoldoutSplit
from tests.support import collect_as_dict

SPEC = FeatureSpec(label="y", numbers=("x",), classes=("kind",))
SPACE = SearchSpace(BoostedTrees(), {"rounds": (2, 8), "max_depth": (1, 4)}, draws=3)


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(600).selectExpr(
        "id",
        "double(id % 17) AS x",
        "string(id % 3) AS kind",
        "sqrt(x) * (id % 3) + sin(id) AS y",
    )
    return HoldoutSplit.draw(df, "id").assign(df)


@pytest.fixture(scope="module")
def folds(rows):
    with folds_of(rows, SPEC) as folds:
        yield folds


@pytest.mark.parametrize("space", STANDARD_SPACES.values())
def test_candidates_are_unique_and_within_search_space(space):
    candidates = space.candidates()
    assert len(set(candidates)) == space.draws
    assert candidates == space.candidates()
    for name, values in space.values.items():
        assert {getattr(candidate, name) for candidate in candidates} <= set(values)


def test_resumed_search_runs_only_remaining_fits(folds, tmp_path):
    def make_search(name):
        return Search(folds, SPACE, str(tmp_path / name))

    assert make_search("stopped").run(stop_after=1) == 3
    assert make_search("stopped").run() == 6
    assert make_search("stopped").run() == 0
    assert collect_as_dict(
        make_search("stopped").scores(), "candidate_no", "run_no"
    ) == {0: 1, 1: 2, 2: 2}

    assert make_search("unstopped").run() == 9
    expected = [
        pytest.approx(r2, rel=1e-9) for r2 in make_search("unstopped").fold_scores()
    ]
    assert make_search("stopped").fold_scores() == expected


def test_grid_search_enumerates_all_candidates_in_order():
    forests = BASELINE_SPACES["random_forest"].candidates()
    assert [(f.trees, f.max_depth) for f in forests] == [
        (25, 8),
        (25, 12),
        (50, 8),
        (50, 12),
    ]


def test_crashed_search_preserves_completed_fits(folds, tmp_path, monkeypatch):
    space = SearchSpace(BoostedTrees(rounds=2), {"max_depth": (1, 2)})
    original_fit, fitted_depths, fail_after = BoostedTrees.fit, [], 4

    def fit_with_injected_failure(learner, *args):
        if len(fitted_depths) == fail_after:
            raise RuntimeError("power cut")
        fitted_depths.append(learner.max_depth)
        return original_fit(learner, *args)

    monkeypatch.setattr(BoostedTrees, "fit", fit_with_injected_failure)
    with pytest.raises(RuntimeError, match="power cut"):
        Search(folds, space, str(tmp_path), at_once=1).run()
    fail_after = 99
    restarted = Search(folds, space, str(tmp_path))
    assert restarted.run() == 2
    assert fitted_depths == [1, 1, 1, 2, 2, 2]
    assert collect_as_dict(
        restarted.scores().groupBy("run_no").count(), "run_no", "count"
    ) == {1: 4, 2: 2}


def test_saved_scores_are_not_reused_when_data_changes(rows, tmp_path):
    def run_and_count_fits(df):
        with folds_of(df, SPEC) as folds:
            return Search(folds, SPACE, str(tmp_path)).run(stop_after=1)

    assert run_and_count_fits(rows) == 3
    assert run_and_count_fits(rows.repartition(7)) == 0
    assert run_and_count_fits(rows.withColumn("y", F.expr("if(id < 9, 0, y)"))) == 3


@pytest.mark.parametrize(
    "space",
    [
        SPACE,
        SearchSpace(ElasticNet(), {"penalty": (0.01, 1.0)}),
        SearchSpace(RandomForest(trees=3), {"max_depth": (1, 5)}),
    ],
)
def test_tuning_cross_validates_without_test_set_leakage(rows, tmp_path, space):
    corrupted_df = rows.withColumn("y", F.expr("if(split = 'test', 1e9 * id, y)"))
    with folds_of(corrupted_df, SPEC) as folds:
        tuning = tune(folds, corrupted_df, space, str(tmp_path))
    best = space.candidates()[tuning.best_no]
    assert sum(tuning.fold_scores[tuning.best_no]) == max(map(sum, tuning.fold_scores))

    expected = evaluate(
        best.fit(rows.filter("fold_no != 1"), SPEC), rows.filter("fold_no = 1"), SPEC
    )
    assert tuning.fold_scores[tuning.best_no][1] == pytest.approx(expected.r2, rel=1e-9)
    assert tuning.best.model.encoding.row_count == 480
    assert evaluate(tuning.best.model, rows.filter("split = 'test'"), SPEC).r2 > 0.7


def test_large_folds_are_binned_once_for_all_candidates(folds, tmp_path, monkeypatch):
    space = SearchSpace(BoostedTrees(rounds=3), {"max_depth": (1, 2)})
    baseline, binned = (
        Search(folds, space, str(tmp_path / name)) for name in ("plain", "large")
    )
    baseline.run()
    monkeypatch.setattr(boosting, "MIN_BINNED_INPUTS", 1)
    monkeypatch.setattr(boosting, "binned", Mock(wraps=boosting.binned))
    assert (binned.run(), binned.run(), boosting.binned.call_count) == (6, 0, 3)
    assert binned.fold_scores() == [
        pytest.approx(r2, rel=1e-9) for r2 in baseline.fold_scores()
    ]


def test_boosted_fits_on_large_fold_share_data_scans(folds, tmp_path, monkeypatch):
    param_grid = {"rounds": (1, 2, 3), "max_depth": (1, 2), "learning_rate": (0.1, 0.5)}
    space = SearchSpace(BoostedTrees(), param_grid, draws=5)
    baseline, binned = (
        Search(folds, space, str(tmp_path / name)) for name in ("plain", "large")
    )
    baseline.run()
    reduce_spy = Mock(wraps=RDD.reduce)
    monkeypatch.setattr(RDD, "reduce", lambda *args: reduce_spy(*args))
    monkeypatch.setattr(boosting, "MIN_BINNED_INPUTS", 1)
    assert binned.run() == 15
    assert reduce_spy.call_count == 3 * max(
        c.rounds * c.max_depth for c in binned.candidates
    )
    assert binned.fold_scores() == [
        pytest.approx(r2, rel=1e-9) for r2 in baseline.fold_scores()
    ]


def test_forests_that_differ_only_in_depth_share_a_fit(
    rows, folds, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        forest, "RandomForestRegressor", Mock(wraps=forest.RandomForestRegressor)
    )
    search = Search(
        folds, SearchSpace(RandomForest(trees=3), {"max_depth": (2, 5)}), str(tmp_path)
    )
    assert (search.run(), forest.RandomForestRegressor.call_count) == (6, 3)
    for candidate, scores in zip(search.candidates, search.fold_scores()):
        standalone_model = candidate.fit(rows.filter("fold_no != 1"), SPEC)
        expected = evaluate(standalone_model, rows.filter("fold_no = 1"), SPEC)
        assert scores[1] == pytest.approx(expected.r2, rel=1e-9)
