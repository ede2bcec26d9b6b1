"""Batch prediction job that cleans and scores raw reports using only an exported model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.domain import REPORT_COLUMNS, SALARY
from paylens.functions.numbers import finite_or_null
from paylens.models import scoring
from paylens.operators.categories import classify
from paylens.operators.features import REPORT_FEATURES, indicator_name, substring_flags
from paylens.operators.imputation import impute
from paylens.sources import model_store
from paylens.sources.tables import SnapshotTable


def predict_new_reports(
    reports: DataFrame, model_dir: str, out_dir: str, *id_columns: str
) -> DataFrame:
    """Write and return each report's ``id_columns``, cleaned fields and prediction.

    Cleaning uses the fill values, rules and skills exported with the deployed model. Reports
    without a salary are kept with a null ``residual_inr``. Existing predictions are overwritten.
    """
    spark = reports.sparkSession
    registry_dir = model_store.resolve_registry_folder(spark, model_dir)
    release = model_store.load_for_serving(spark, registry_dir)
    preprocessing = model_store.load_preprocessing(spark, registry_dir)

    imputed_df = impute(
        reports.select(*id_columns, *REPORT_COLUMNS), preprocessing.fills.by_column()
    )
    clean_df = classify(imputed_df, preprocessing.rules).withColumn(
        SALARY, finite_or_null(SALARY)
    )
    spec = replace(REPORT_FEATURES, flags=preprocessing.encoding.flags)
    flags = {
        skill: spec.flags[indicator_name("skill", skill)]
        for skill in release.metadata.all_skills
    }
    predictions_df = (
        substring_flags(
            clean_df.withColumn("skills_text", F.col("skills")), "skills_text", flags
        )
        .select(
            *clean_df.columns,
            scoring.prediction(release.predictor, spec).alias("prediction_inr"),
        )
        .withColumn("residual_inr", F.col(SALARY) - F.col("prediction_inr"))
    )
    return SnapshotTable(spark, f"{out_dir}/predictions").write(predictions_df)
