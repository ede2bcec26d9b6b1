import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from paylens import cli
from paylens.jobs import predict, train
from paylens.jobs.clean_table import CleanTable
from paylens.jobs.explore import explore
from paylens.jobs.ingest import IngestedReports
from paylens.jobs.submissions import merge_submissions
from paylens.models.boosting import BoostedTrees
from paylens.models.comparison import compare, evaluate
from paylens.models.elastic_net import ElasticNet
from paylens.models.forest import RandomForest
from paylens.models.search import STANDARD_SPACES
from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import FillValues, clean
from paylens.operators.encoding import Encoding
from paylens.operators.monitoring import release_metrics
from paylens.operators.sampling import filter_test_rows
from paylens.plans import cleaning, features, inputs
from paylens.plans.cleaning_sql import MERGE_SALARY_SUBMISSIONS
from paylens.sources import model_store
from paylens.sources.catalog import read_table, table_path
from paylens.sources.tables import SnapshotTable
from tests.support import assert_same_rows, column, collect_as_dict, run_sql

RULES = RuleSet.standard()
QUICK_LEARNERS = {
    "elastic_net": ElasticNet(),
    "random_forest": RandomForest(trees=5, max_depth=9),
    "boosted_trees": BoostedTrees(rounds=8),
}


def read_snapshot(spark, base_dir, name):
    return SnapshotTable(spark, f"{base_dir}/{name}").read()


def test_merge_handles_out_of_order_and_replayed_submissions(
    spark, awkward_dir, tmp_path
):
    reports_df = inputs.load_raw_reports(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, "salary_submissions")
    merge_submissions(
        reports_df, feed_df.where("submission_id > 150"), str(tmp_path), batches=1
    )
    merged_df = merge_submissions(reports_df, feed_df, str(tmp_path), batches=5).drop(
        "submitted_at"
    )
    assert_same_rows(merged_df, run_sql(MERGE_SALARY_SUBMISSIONS, awkward_dir))


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    old_df = inputs.load_raw_reports(spark, awkward_dir)
    new_df = old_df.where(
        "NOT (experience_years BETWEEN -5 AND 4) OR experience_years IS NULL"
    )
    table = CleanTable(spark, str(tmp_path))
    clean_count = table.build(old_df, RULES).count()
    assert table.row_counts().collect() == [(400, clean_count, 400 - clean_count)]

    deleted_df = old_df.join(new_df, "row_id", "anti")
    assert set(column(table.refresh(new_df, deleted_df), "change_type")) == {
        "update",
        "delete",
    }
    assert table.fill_values() == FillValues.fit(new_df)
    assert_same_rows(table.read(), clean(new_df, FillValues.fit(new_df), RULES))

    files = table.read().inputFiles()
    assert table.refresh(new_df, deleted_df).isEmpty()
    assert table.read().inputFiles() == files


def test_explore_rerun_overwrites_all_charts(spark, tmp_path):
    # Synthetic reports.
    for name, lines in [
        ("a", "QA,1,,Pune,Go,100000\nQA,2,,,Go,300000"),
        ("b", ",,,Noida,,500000"),
    ]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "reports.csv").write_text(lines)
        charts = explore(spark, str(tmp_path / name), str(tmp_path / "out"), RULES)
    assert {"density", "scatter", "trend_band", "outliers"} < set(charts)
    assert read_snapshot(spark, tmp_path, "out/charts/trend_band").isEmpty()
    means_df = read_snapshot(spark, tmp_path, "out/charts/city_mean")
    assert collect_as_dict(means_df, "location", "mean_lpa") == {"Noida": 5.0}


def test_training_job_exports_best_tuned_model(spark, medium_dir, tmp_path):
    model_dir = str(tmp_path)
    csv_dir = inputs.extract_csv_files(spark, medium_dir)
    param_grid = {"rounds": (5, 15)}
    spaces = {
        name: replace(space, values=param_grid)
        for name, space in STANDARD_SPACES.items()
    }
    options = {"spaces": spaces, "tuning_rows": 3_000}
    metrics = train.train_and_export(spark, csv_dir, model_dir, RULES, **options)
    metrics = metrics.toPandas().set_index("model")
    best_name = metrics.r2[["tuned_boosted_trees", "tuned_slow_boosted_trees"]].idxmax()
    assert len(metrics) == 6
    assert metrics.index[metrics.selected].tolist() == [best_name]
    assert metrics.r2.drop("elastic_net").min() > metrics.r2["elastic_net"] > 0

    release = model_store.load_for_serving(spark, model_dir)
    preprocessing = model_store.load_preprocessing(spark, model_dir)
    reports_df = IngestedReports(spark, f"{model_dir}/training").reports()
    data = train.TrainingData.prepare(reports_df, preprocessing.rules)
    assert (preprocessing.fills, release.metadata.model_name) == (data.fills, best_name)
    assert preprocessing.encoding.row_count == metrics.train_rows[best_name]
    scores = evaluate(release, filter_test_rows(data.rows))
    assert (scores.mae, scores.r2) == pytest.approx(
        (metrics.mae[best_name], release.metadata.r2)
    )

    search_dir = "training/tuned_slow_boosted_trees"
    (rounds,) = column(
        read_snapshot(spark, model_dir, f"{search_dir}/candidates").where("is_best"),
        "rounds",
    )
    (loss_log,) = Path(model_dir).glob(f"{search_dir}/loss/*/*.csv")
    assert len(loss_log.read_text().splitlines()) == 1 + rounds
    assert read_snapshot(spark, model_dir, "training/missing_values").count() == 18
    assert read_snapshot(spark, model_dir, "training/class_counts").count() == 24


def test_retrained_model_is_promoted_only_if_better(spark, small_dir, tmp_path):
    data = inputs.load_training_data(spark, small_dir)
    model_dir = str(tmp_path / "model")
    deployed = model_store.load_deployed(spark, small_dir)

    def retrain_and_select(current_model, learner):
        metrics_df = train.retrain_and_promote(data, current_model, model_dir, learner)
        return column(metrics_df.where("selected"), "model")

    assert retrain_and_select(deployed, BoostedTrees(rounds=1)) == ["deployed"]
    assert not Path(model_dir).exists()
    drifted = replace(deployed, predictor=replace(deployed.predictor, intercept=0.0))
    assert retrain_and_select(drifted, BoostedTrees(rounds=1)) == ["retrained"]
    promoted_metadata = model_store.load_deployed_metadata(spark, model_dir)
    assert promoted_metadata.model_id == deployed.metadata.model_id + 1


def test_all_model_types_can_be_reloaded_and_compared(spark, small_dir, tmp_path):
    data = inputs.load_training_data(spark, small_dir)
    model_dir = str(tmp_path)
    results = compare(data.rows, QUICK_LEARNERS)
    assert [
        data.export(name, result, model_dir) for name, result in results.items()
    ] == [1, 2, 3]

    releases = model_store.load_releases(spark, model_dir)
    for release, result in zip(releases, results.values(), strict=True):
        assert_same_rows(
            release.transform(data.rows), result.model.transform(data.rows)
        )
    mae_by_model = collect_as_dict(
        release_metrics(filter_test_rows(data.rows), releases), "model_name", "mae"
    )
    assert mae_by_model == pytest.approx(
        {name: result.mae for name, result in results.items()}
    )
    assert not list(tmp_path.glob("*/model_trees.parquet"))
    with pytest.raises(model_store.MissingModelError, match="no model 4"):
        model_store.load_for_serving(spark, model_dir, model_id=4)

    reports_df = inputs.load_raw_reports(spark, small_dir)
    predictions = predict.predict_new_reports(
        reports_df, model_dir, f"{model_dir}/out", "row_id"
    )
    assert_same_rows(
        predictions.dropna(subset="salary_inr").select("row_id", "prediction_inr"),
        releases[-1].transform(data.rows).select("row_id", "prediction"),
    )


def test_predict_raises_without_exported_fill_values(spark, small_dir, tmp_path):
    with pytest.raises(model_store.MissingModelError, match="fill_values"):
        predict.predict_new_reports(
            inputs.load_raw_reports(spark, small_dir), small_dir, str(tmp_path)
        )


def test_persisted_fill_values_and_encoding_can_be_reloaded(spark, small_dir, tmp_path):
    cleaning.imputation_values(spark, small_dir, f"{tmp_path}/fills")
    encoded_df = features.encode_training_rows(spark, small_dir, f"{tmp_path}/encoding")
    fill_values = FillValues.from_table(read_snapshot(spark, tmp_path, "fills"))
    assert fill_values == FillValues.fit(inputs.load_raw_reports(spark, small_dir))
    encoding = Encoding.from_table(read_snapshot(spark, tmp_path, "encoding"))
    features_df = inputs.clean_features(spark, small_dir)
    assert_same_rows(
        features_df.select("row_id", encoding.features(), "salary_inr"), encoded_df
    )


def test_refresh_updates_only_given_keys_and_preserves_base_files(
    spark, small_dir, tmp_path
):
    old_df = inputs.load_raw_reports(spark, small_dir)
    table = CleanTable(spark, str(tmp_path))
    base_df = table.build(old_df, RULES)
    keys_df = base_df.orderBy("row_id").limit(1)
    changes_df = table.refresh(
        old_df.withColumn("salary_inr", old_df.salary_inr + 1), keys_df
    )
    assert column(changes_df, "row_id") == column(keys_df, "row_id")
    assert set(base_df.inputFiles()) < set(table.read().inputFiles())


def test_cli_runs_clean_refresh_and_advise(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)
    reports_arg = f"--reports={table_path(small_dir, 'salary_raw')}"
    out_arg = f"--out={tmp_path}"
    profiles_arg = f"--profiles={table_path(small_dir, 'profiles')}"
    submissions_arg = f"--submissions={table_path(small_dir, 'salary_submissions')}"
    cli.main(
        [
            "clean",
            reports_arg,
            out_arg,
            f"--rules={table_path(small_dir, 'category_rules')}",
        ]
    )
    cli.main(["refresh", reports_arg, submissions_arg, out_arg])
    cli.main(["advise", profiles_arg, f"--model={small_dir}", out_arg])
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ["rows_dropped", "insert", "top_skills"])

    with pytest.raises(SystemExit):
        cli.main(["advise", profiles_arg, f"--model={tmp_path}", out_arg])
    assert "Train and export a model first" in capsys.readouterr().err
