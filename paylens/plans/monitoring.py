"""Monitoring queries for released models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.domain import SALARY
from paylens.execution import run_concurrently, spread
from paylens.operators import monitoring
from paylens.operators.cleaning import clean
from paylens.operators.drift import column_drift
from paylens.operators.explanations import input_importance
from paylens.operators.features import report_features
from paylens.operators.wording import describe_models
from paylens.plans.inputs import (
    clean_features,
    load_fills_and_rules,
    load_raw_reports,
    load_valid_profiles,
)
from paylens.sources.catalog import read_table
from paylens.sources.model_store import MissingModelError, load_deployed, load_releases


def _load_features_and_models(
    model_loader: Callable, spark: SparkSession, data_dir: str
) -> list:
    """Build features for the cleaned reports and load the models concurrently."""
    tasks = [
        partial(loader, spark, data_dir) for loader in (clean_features, model_loader)
    ]
    return run_concurrently(spark, tasks)


def predict_reported_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's prediction (no salary floor) and residual per cleaned report."""
    predictions_df = monitoring.predict_reports(
        *_load_features_and_models(load_deployed, spark, data_dir)
    )
    return predictions_df.select("row_id", SALARY, "prediction_inr", "residual_inr")


def stored_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each released model on the current cleaned reports and flag the best one."""
    return monitoring.release_metrics(
        *_load_features_and_models(load_releases, spark, data_dir)
    )


def model_errors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's bias and error by job title, location and education level."""
    return monitoring.errors_by_class(
        *_load_features_and_models(load_deployed, spark, data_dir)
    )


def stored_model_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each released model's RMSE per boosting round to show where the loss plateaus."""
    return monitoring.release_loss_by_round(
        *_load_features_and_models(load_releases, spark, data_dir)
    )


def model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for the deployed model."""
    features_df, release = _load_features_and_models(load_deployed, spark, data_dir)
    return input_importance(spread(features_df), release.trees)


def submission_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and salary drift between the survey baseline and the submissions."""
    cleaning_params = load_fills_and_rules(spark, data_dir)
    baseline_df = report_features(
        clean(load_raw_reports(spark, data_dir), *cleaning_params)
    )
    submissions_df = clean(
        read_table(spark, data_dir, "salary_submissions"), *cleaning_params
    )
    return column_drift(
        baseline_df, report_features(submissions_df, "submission_id").distinct()
    )


def model_release_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the prediction shift between the deployed model and the previous release, if any."""
    releases = load_releases(spark, data_dir, last=2)
    if not releases:
        raise MissingModelError(f"The model_metadata in {data_dir} lists no model.")
    previous, deployed = releases[0], releases[-1]
    profiles_df = load_valid_profiles(spark, data_dir, deployed.metadata).filter(
        F.lit(previous is not deployed)
    )
    return monitoring.release_shift(
        profiles_df, previous, deployed, by=["job_title", "location"]
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's name, MAE and R-squared, formatted for display."""
    return describe_models(read_table(spark, data_dir, "model_metadata"))
