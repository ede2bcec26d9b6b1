"""Test the accuracy of the training queries on holdout data.

All queries use their full settings, except that the boosted-tree searches run a tenth of the rounds.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.models.search import BOOSTED_TREES_SPACE
from paylens.plans import training
from paylens.plans.features import holdout_split
from paylens.plans.features_sql import (
    ENCODE_TRAINING_ROWS,
    PROFILE_FEATURES,
    TRAINING_FEATURES,
)
from paylens.plans.streams_sql import STREAM_CLEAN_SUBMISSIONS
from paylens.sources.catalog import read_table, table_path
from tests.support import assert_same_rows, run_sql

FEW_ROUNDS = {"rounds": (5, 10, 15)}
SHORT_SPACE = replace(
    BOOSTED_TREES_SPACE, values=BOOSTED_TREES_SPACE.values | FEW_ROUNDS
)
LONG_RUNS = [
    (training.random_forest_holdout, "medium"),
    (training.boosted_trees_holdout, "medium"),
    (training.slow_boosted_trees_holdout, "medium"),
    *[(training.compare_models, dataset) for dataset in ("small", "awkward", "bare")],
    (training.boosting_loss_curve, "medium"),
    (training.save_and_reload_model, "medium"),
    (training.retrain_and_advise, "medium"),
    (training.predict_from_export, "medium"),
    (training.retrain_and_promote, "medium"),
]


@pytest.fixture(scope="module")
def result(spark, request):
    """Yield a result getter for slow queries, run concurrently as one fit leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        (query, dataset): pool.submit(
            query, spark, request.getfixturevalue(f"{dataset}_dir")
        )
        for query, dataset in LONG_RUNS
    }
    yield lambda query, dataset="medium": futures[query, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def short_search(monkeypatch):
    monkeypatch.setattr(training, "BOOSTED_TREES_SPACE", SHORT_SPACE)


def r2(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


@pytest.fixture(scope="module")
def reports(spark, medium_dir):
    """Return each cleaned report with its split and a least-squares baseline prediction."""
    encoded_pdf = run_sql(ENCODE_TRAINING_ROWS, medium_dir).to_pandas()
    reports_pdf = encoded_pdf.merge(holdout_split(spark, medium_dir).toPandas())
    x = np.stack(reports_pdf.features)
    is_train = reports_pdf.split == "train"
    weights, *_ = np.linalg.lstsq(x[is_train], reports_pdf.salary_inr[is_train])
    return reports_pdf.assign(
        features=reports_pdf.features.map(tuple), linear=x @ weights
    )


@pytest.fixture(scope="module")
def linear_r2(reports):
    test_pdf = reports[reports.split == "test"]
    return r2(test_pdf.salary_inr, test_pdf.linear)


@pytest.mark.parametrize(
    "query",
    [
        training.random_forest_holdout,
        training.boosted_trees_holdout,
        training.slow_boosted_trees_holdout,
    ],
)
def test_tree_models_outperform_linear_baseline_on_test_set(
    result, reports, linear_r2, query
):
    predictions_pdf = result(query).toPandas().merge(reports)
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert len(predictions_pdf) == len(reports)
    assert (predictions_pdf.groupby("features").prediction_inr.nunique() == 1).all()
    assert r2(test_pdf.salary_inr, test_pdf.prediction_inr) > linear_r2 + 0.05


@pytest.mark.parametrize(
    "query",
    [
        training.elastic_net_holdout,
        training.random_forest_holdout,
        training.boosted_trees_holdout,
    ],
)
def test_predictions_ignore_test_labels_and_partitioning(
    spark, small_dir, tmp_path, query
):
    baseline_df = query(spark, small_dir)
    reports_df = read_table(spark, small_dir, "salary_raw")
    perturbed_df = reports_df.join(
        baseline_df.select("row_id", "split"), "row_id", "left"
    ).withColumn("salary_inr", F.expr("if(split = 'test', 9 * salary_inr, salary_inr)"))
    perturbed_df.repartition(3).write.parquet(table_path(tmp_path, "salary_raw"))
    shutil.copy(table_path(small_dir, "category_rules"), tmp_path)
    assert_same_rows(
        query(spark, str(tmp_path)).drop("salary_inr"), baseline_df.drop("salary_inr")
    )


def test_models_are_compared_on_the_same_test_rows(spark, small_dir, result):
    metrics_pdf = result(training.compare_models, "small").toPandas().set_index("model")
    test_pdf = (
        training.elastic_net_holdout(spark, small_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert metrics_pdf.sort_values("r2", ascending=False).rank_no.tolist() == [
        1,
        2,
        3,
        4,
    ]
    assert set(metrics_pdf.test_rows) == {len(test_pdf)}
    assert np.allclose(
        metrics_pdf.rmse**2 / (1 - metrics_pdf.r2), np.var(test_pdf.salary_inr)
    )
    assert metrics_pdf.r2["elastic_net"] == pytest.approx(
        r2(test_pdf.salary_inr, test_pdf.prediction_inr)
    )


@pytest.mark.parametrize("tables", ["awkward", "bare"])
def test_all_models_train_on_edge_case_data(result, tables):
    metrics_pdf = result(training.compare_models, tables).toPandas()
    assert len(metrics_pdf) == 4
    assert np.isfinite(metrics_pdf.rmse).all()


@pytest.mark.parametrize(
    "query",
    [
        training.elastic_net_holdout,
        training.random_forest_holdout,
        training.boosted_trees_holdout,
        training.slow_boosted_trees_holdout,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    predictions_df = query(spark, empty_dir)
    assert predictions_df.columns == ["row_id", "split", "salary_inr", "prediction_inr"]
    assert predictions_df.isEmpty()


def test_tuning_selects_best_elastic_net_and_random_forest_candidates(spark, small_dir):
    tuning_pdf = training.tune_any_model(spark, small_dir).toPandas()
    assert tuning_pdf.model.value_counts().to_dict() == {
        "elastic_net": 6,
        "random_forest": 4,
    }
    assert tuning_pdf.penalty.isna().tolist() == tuning_pdf.trees.notna().tolist()
    assert set(tuning_pdf.index[tuning_pdf.is_best]) == set(
        tuning_pdf.groupby("model").mean_r2.idxmax()
    )
    assert tuning_pdf.test_r2.notna().tolist() == tuning_pdf.is_best.tolist()


def test_best_candidate_generalizes_to_test_set(
    spark, medium_dir, linear_r2, short_search
):
    candidates = training.tune_boosted_trees(spark, medium_dir).collect()
    (best,) = [candidate for candidate in candidates if candidate.is_best]
    assert [candidate.candidate_no for candidate in candidates] == list(range(8))
    assert [c for c in candidates if c.test_r2 is not None] == [best]
    assert best.mean_r2 == pytest.approx(max(np.mean(c.fold_r2) for c in candidates))
    assert linear_r2 < best.test_r2 == pytest.approx(best.mean_r2, abs=0.05)


def test_resumed_search_records_each_fit_once(spark, small_dir, short_search):
    fits_df = training.resume_model_search(spark, small_dir).orderBy(
        "candidate_no", "fold_no"
    )
    assert fits_df.select("candidate_no", "fold_no", "run_no", "rounds").collect() == [
        (candidate_no, fold_no, 1 if candidate_no < 4 else 2, candidate.rounds)
        for candidate_no, candidate in enumerate(SHORT_SPACE.candidates())
        for fold_no in range(3)
    ]


def test_training_loss_decreases_monotonically(result, reports):
    losses_pdf = result(training.boosting_loss_curve).orderBy("round_no").toPandas()
    assert losses_pdf.round_no.tolist() == list(range(100))
    assert losses_pdf.rmse.is_monotonic_decreasing
    assert losses_pdf.rmse.iloc[0] < np.std(reports.salary_inr)
    assert losses_pdf.rmse.iloc[-1] < np.std(reports.salary_inr - reports.linear)


def test_reloaded_model_matches_original(result, linear_r2):
    (summary,) = result(training.save_and_reload_model).collect()
    assert (summary.model_name, summary.feature_count, summary.changed_rows) == (
        "boosted_trees",
        19,
        0,
    )
    assert (summary.reloaded_mae, summary.reloaded_r2) == pytest.approx(
        (summary.mae, summary.r2)
    )
    assert summary.r2 > linear_r2


def test_retrained_model_advice_correlates_with_reported_salaries(result, medium_dir):
    profiles_pdf = run_sql(PROFILE_FEATURES, medium_dir).to_pandas()
    advice_pdf = (
        result(training.retrain_and_advise).toPandas().merge(profiles_pdf, how="outer")
    )
    assert len(advice_pdf) == len(profiles_pdf)
    assert advice_pdf.prediction_inr.ge(300_000).all()
    assert advice_pdf.best_gain_inr.dropna().gt(1_000).all()

    reports_pdf = run_sql(TRAINING_FEATURES, medium_dir).to_pandas()
    mean_salaries = reports_pdf.groupby(
        ["job_title", reports_pdf.experience_years // 1]
    ).salary_inr.mean()
    advice_pdf["experience_years"] //= 1
    comparison_pdf = advice_pdf.merge(mean_salaries.reset_index())
    assert comparison_pdf.prediction_inr.corr(comparison_pdf.salary_inr) > 0.9


def test_reloaded_elastic_net_and_random_forest_produce_complete_advice(
    spark, small_dir
):
    profiles_pdf = run_sql(PROFILE_FEATURES, small_dir).to_pandas()
    advice_pdf = (
        training.advise_with_any_model(spark, small_dir).toPandas().merge(profiles_pdf)
    )
    assert advice_pdf.model.value_counts().tolist() == [len(profiles_pdf)] * 2
    whole_years_pdf = advice_pdf[advice_pdf.experience_years % 1 == 0]
    curve_values = [
        curve[int(years)]
        for curve, years in zip(
            whole_years_pdf.curve_lpa, whole_years_pdf.experience_years
        )
    ]
    assert curve_values == pytest.approx(
        (whole_years_pdf.prediction_inr / 1e5).tolist()
    )
    by_model_pdf = advice_pdf.pivot(
        index="profile_id", columns="model", values="prediction_inr"
    )
    assert 0.7 < by_model_pdf.elastic_net.corr(by_model_pdf.random_forest) < 1


def test_submissions_are_cleaned_and_scored_with_exported_model(result, medium_dir):
    predictions_df = result(training.predict_from_export)
    expected_ids = run_sql(
        "SELECT DISTINCT submission_id FROM salary_submissions", medium_dir
    )
    assert_same_rows(predictions_df.select("submission_id"), expected_ids)
    cleaned = run_sql(STREAM_CLEAN_SUBMISSIONS, medium_dir).drop_columns("submitted_at")
    assert_same_rows(
        predictions_df.dropna(subset="residual_inr").select(cleaned.column_names),
        cleaned,
    )
    predictions_pdf = predictions_df.toPandas()
    assert np.isfinite(predictions_pdf.prediction_inr).all()
    assert (
        r2(predictions_pdf.dropna().salary_inr, predictions_pdf.dropna().prediction_inr)
        > 0.7
    )


def test_promotion_selects_model_with_highest_r2(result, linear_r2):
    metrics_pdf = result(training.retrain_and_promote).toPandas().set_index("model")
    assert metrics_pdf.index[metrics_pdf.selected].tolist() == [metrics_pdf.r2.idxmax()]
    assert metrics_pdf.r2["retrained"] > linear_r2
    assert np.allclose(*(metrics_pdf.rmse**2 / (1 - metrics_pdf.r2)))
