"""Evaluate released models against reported salaries and compare releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.domain import CATEGORICAL_COLUMNS, SALARY
from paylens.execution import create_local_table
from paylens.models import scoring
from paylens.models.release import Release
from paylens.operators.advice import floored
from paylens.operators.features import FORM_FEATURES, REPORT_FEATURES
from paylens.operators.metrics import error_aggregates, rank_models, regression_metrics
from paylens.operators.profiling import unpivot_classes


def predict_reports(features_df: DataFrame, release: Release) -> DataFrame:
    """Add each report's raw ``prediction_inr`` (no floor applied) and its ``residual_inr``."""
    predictions_df = release.transform(features_df).withColumnRenamed(
        "prediction", "prediction_inr"
    )
    return predictions_df.withColumn(
        "residual_inr", F.col(SALARY) - F.col("prediction_inr")
    )


def release_metrics(features_df: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Evaluate all releases in one scan. ``is_best`` marks the top R-squared (oldest on ties)."""
    models_df = create_local_table(
        features_df.sparkSession,
        [
            vars(release.metadata) | {"model_no": i}
            for i, release in enumerate(releases)
        ],
        "model_no int, model_id bigint, model_name string",
    )
    predictions = scoring.predictions(
        [release.predictor for release in releases], REPORT_FEATURES
    )
    predictions_df = features_df.select(
        SALARY, F.posexplode(predictions).alias("model_no", "prediction")
    )
    metrics_df = regression_metrics(predictions_df, SALARY, "prediction", ["model_no"])
    return rank_models(metrics_df.join(models_df, "model_no"), "model_id").selectExpr(
        "model_id",
        "model_name",
        "row_count",
        "mae",
        "rmse",
        "r2",
        "rank_no = 1 AS is_best",
    )


def errors_by_class(features_df: DataFrame, release: Release) -> DataFrame:
    """Compute error metrics and coverage of the displayed range per title, city and degree."""
    in_range = F.abs(F.col(SALARY) - floored("prediction_inr")) <= release.metadata.mae
    return (
        unpivot_classes(
            predict_reports(features_df, release),
            CATEGORICAL_COLUMNS,
            SALARY,
            "prediction_inr",
        )
        .groupBy("column_name", "class_name")
        .agg(
            *error_aggregates(SALARY, "prediction_inr"),
            F.avg(in_range.cast("double")).alias("range_coverage"),
        )
    )


def release_loss_by_round(
    features_df: DataFrame, releases: Sequence[Release]
) -> DataFrame:
    """Compute each release's staged ``rmse`` after every tree, skipping releases without trees."""
    releases = [release for release in releases if release.round_nos]
    tree_rows = [
        {
            "model_no": i,
            "tree_no": tree_no,
            "model_id": release.metadata.model_id,
            "round_no": round_no,
        }
        for i, release in enumerate(releases)
        for tree_no, round_no in enumerate(release.round_nos)
    ]
    schema = "model_no int, tree_no int, model_id bigint, round_no int"
    return (
        scoring.loss_by_round(
            features_df, [release.trees for release in releases], REPORT_FEATURES
        )
        .join(
            create_local_table(features_df.sparkSession, tree_rows, schema),
            ["model_no", "tree_no"],
        )
        .select("model_id", "round_no", "rmse")
    )


def release_shift(
    forms_df: DataFrame, old_release: Release, new_release: Release, by: Sequence[str]
) -> DataFrame:
    """Summarize the change in displayed predictions between two releases for each group."""
    predictions = scoring.predictions(
        [old_release.predictor, new_release.predictor], FORM_FEATURES
    )
    return (
        forms_df.withColumn("both", predictions)
        .withColumn("shift", floored(F.get("both", 1)) - floored(F.get("both", 0)))
        .groupBy(*by)
        .agg(
            F.count("*").alias("profile_count"),
            F.avg("shift").alias("mean_shift_inr"),
            F.max(F.abs("shift")).alias("max_abs_shift_inr"),
            F.count_if(F.abs("shift") > old_release.metadata.mae).alias(
                "beyond_old_range"
            ),
        )
    )
