"""Queries that train, compare, tune, save and promote models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.domain import SALARY
from paylens.execution import run_concurrently, create_local_table
from paylens.jobs import predict, serve, train
from paylens.models.comparison import (
    BOOSTED_TREES,
    ELASTIC_NET,
    RANDOM_FOREST,
    SLOW_BOOSTED_TREES,
    compare,
)
from paylens.models.fitted import Learner
from paylens.models.search import (
    BASELINE_SPACES,
    BOOSTED_TREES_SPACE,
    SLOW_BOOSTED_TREES_SPACE,
    Search,
    SearchSpace,
    folds_of,
    tune,
)
from paylens.operators.condensing import condensed
from paylens.operators.features import REPORT_FEATURES
from paylens.operators.metrics import error_aggregates, rank_models
from paylens.operators.sampling import filter_test_rows, train_rows
from paylens.plans.inputs import (
    load_class_rules,
    clean_features,
    extract_csv_files,
    load_current_reports,
    load_training_data,
)
from paylens.sources import model_store
from paylens.sources.catalog import read_table
from paylens.sources.folders import new_run_folder

# A reloaded model's prediction counts as changed if it differs by more than this many rupees.
RELOAD_TOLERANCE_INR = 0.01


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net coefficients for experience and each title, city, degree and skill."""
    weights = ELASTIC_NET.fit(clean_features(spark, data_dir)).predictor.coefficients()
    rows = [
        {"feature": name, "coefficient": weight} for name, weight in weights.items()
    ]
    return create_local_table(spark, rows, "feature string, coefficient double")


def _evaluate_holdout(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    """Fit the learner on the training split and score all rows.

    If the training split is empty, there is at most one test row, and its prediction defaults to 0.
    """
    data = load_training_data(spark, data_dir)
    if data.split.train_rows:
        predictions = learner.fit(train_rows(data.rows)).transform(data.rows)
    else:
        predictions = data.rows.withColumn("prediction", F.lit(0.0))
    return predictions.selectExpr(
        "row_id", "split", SALARY, "prediction AS prediction_inr"
    )


def elastic_net_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net on the training split and score all rows."""
    return _evaluate_holdout(spark, data_dir, ELASTIC_NET)


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest on the training split and score all rows."""
    return _evaluate_holdout(spark, data_dir, RANDOM_FOREST)


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees on the training split and score all rows."""
    return _evaluate_holdout(spark, data_dir, BOOSTED_TREES)


def slow_boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the deeper boosted trees with a lower learning rate and score all rows."""
    return _evaluate_holdout(spark, data_dir, SLOW_BOOSTED_TREES)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four regressors on the same split and rank them by test R-squared."""
    data = load_training_data(spark, data_dir)
    metrics = data.metrics_table(compare(data.rows))
    return rank_models(metrics, "model_no").drop("model_no", "selected")


def _run_tuning(spark: SparkSession, data_dir: str, space: SearchSpace) -> DataFrame:
    df = load_training_data(spark, data_dir).rows
    run_dir = new_run_folder(spark, "search")
    with folds_of(df) as folds:
        return tune(folds, df, space, run_dir).to_table(spark)


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate eight random boosted-tree hyperparameter sets; refit and test the best."""
    return _run_tuning(spark, data_dir, BOOSTED_TREES_SPACE)


def tune_slow_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten random hyperparameter sets (max 1,000 trees); refit and test the best."""
    return _run_tuning(spark, data_dir, SLOW_BOOSTED_TREES_SPACE)


def tune_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the elastic net and random forest grids; refit and test the best of each."""
    df = load_training_data(spark, data_dir).rows
    run_dir = new_run_folder(spark, "search")
    with folds_of(df) as folds:
        searches = [
            partial(tune, folds, df, space, run_dir)
            for space in BASELINE_SPACES.values()
        ]
        results = run_concurrently(spark, searches)
    by_model = zip(BASELINE_SPACES, results)
    tables = [
        result.to_table(spark).withColumn("model", F.lit(name))
        for name, result in by_model
    ]
    param_names = [name for space in BASELINE_SPACES.values() for name in space.values]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).select(
        "model",
        "candidate_no",
        *param_names,
        "fold_r2",
        "mean_r2",
        "is_best",
        "test_r2",
    )


def resume_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a search halfway, resume it, and report which run fitted each candidate."""
    run_dir = new_run_folder(spark, "search")
    with folds_of(load_training_data(spark, data_dir).rows) as folds:
        Search(folds, BOOSTED_TREES_SPACE, run_dir).run(
            stop_after=BOOSTED_TREES_SPACE.draws // 2
        )
        resumed_search = Search(folds, BOOSTED_TREES_SPACE, run_dir)
        resumed_search.run()
    return resumed_search.scores()


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the slow boosted trees on all cleaned reports and log the RMSE per boosting round."""
    with condensed(clean_features(spark, data_dir), REPORT_FEATURES) as (
        train_df,
        weighted,
    ):
        model = SLOW_BOOSTED_TREES.fit(train_df, weighted)
        loss_log = train.write_loss_log(
            model, train_df, new_run_folder(spark, "loss"), weighted
        )
    return loss_log.toDF("round_no", "rmse")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload a trained model, comparing its metrics and predictions to the original."""
    data = load_training_data(spark, data_dir)
    model_dir = new_run_folder(spark, "model")
    model = train.retrain(data, model_dir).model
    reloaded_model = model_store.load_for_serving(spark, model_dir)
    baseline_df = model.transform(filter_test_rows(data.rows)).withColumnRenamed(
        "prediction", "before"
    )
    changed_count = F.count_if(
        F.abs(F.col("prediction") - F.col("before")) > RELOAD_TOLERANCE_INR
    )
    metadata = reloaded_model.metadata
    return (
        reloaded_model.transform(baseline_df)
        .agg(
            *error_aggregates(SALARY, "prediction"), changed_count.alias("changed_rows")
        )
        .select(
            F.lit(metadata.model_name).alias("model_name"),
            F.lit(len(metadata.feature_columns)).alias("feature_count"),
            F.lit(metadata.median_exp).cast("double").alias("median_exp"),
            F.lit(metadata.mae).alias("mae"),
            F.lit(metadata.r2).cast("double").alias("r2"),
            F.col("row_count").alias("test_rows"),
            F.col("mae").alias("reloaded_mae"),
            F.col("r2").alias("reloaded_r2"),
            "changed_rows",
        )
    )


def train_and_export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the CSV files: compare four models, tune two, export the best."""
    csv_dir = extract_csv_files(spark, data_dir)
    model_dir = new_run_folder(spark, "model")
    rules = load_class_rules(spark, data_dir)
    return train.train_and_export(spark, csv_dir, model_dir, rules, by_header=False)


def retrain_and_advise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a model, then run the serving job on all profiles using the export."""
    model_dir = new_run_folder(spark, "model")
    train.retrain(load_training_data(spark, data_dir), model_dir)
    advice_df = serve.advise_profiles(
        read_table(spark, data_dir, "profiles"),
        model_dir,
        new_run_folder(spark, "advice"),
        form=model_store.load_deployed_metadata(spark, data_dir),
    )
    return advice_df.selectExpr(
        "profile_id",
        "prediction_inr",
        "low_inr",
        "high_inr",
        "get(top_skills, 0) AS best_skill",
        "get(top_gains_inr, 0) AS best_gain_inr",
    )


def advise_with_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an elastic net and a random forest; run the serving job on all profiles with each."""
    data = load_training_data(spark, data_dir)
    run_dir = new_run_folder(spark, "models")
    profiles = read_table(spark, data_dir, "profiles")
    form = model_store.load_deployed_metadata(spark, data_dir)
    results = compare(
        data.rows, {"elastic_net": ELASTIC_NET, "random_forest": RANDOM_FOREST}
    )
    ids = {
        name: data.export(name, result, f"{run_dir}/model")
        for name, result in results.items()
    }
    advice_dfs = [
        serve.advise_profiles(
            profiles, f"{run_dir}/model", f"{run_dir}/{name}", form, model_id
        )
        .select(F.lit(name).alias("model"), "*")
        .drop("model_id")
        for name, model_id in ids.items()
    ]
    return reduce(DataFrame.union, advice_dfs)


def predict_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a model, then clean and score each submission using only its artifacts."""
    model_dir = new_run_folder(spark, "model")
    out_dir = new_run_folder(spark, "predictions")
    train.retrain(load_training_data(spark, data_dir), model_dir)
    reports = read_table(spark, data_dir, "salary_submissions").distinct()
    return predict.predict_new_reports(
        reports, model_dir, out_dir, "submission_id", "row_id"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with submissions merged in; promote only if it outperforms the deployed model."""
    deployed = model_store.load_deployed(spark, data_dir)
    rules = load_class_rules(spark, data_dir)
    data = train.TrainingData.prepare(load_current_reports(spark, data_dir), rules)
    return train.retrain_and_promote(data, deployed, new_run_folder(spark, "model"))
