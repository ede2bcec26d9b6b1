"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from paylens.domain import FORM_COLUMNS, SALARY
from paylens.execution import run_concurrently, spread
from paylens.jobs.submissions import with_submissions
from paylens.jobs.train import TrainingData
from paylens.models.release import Metadata, Release
from paylens.operators.advice import score
from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import FillValues, clean, fill_missing_values
from paylens.operators.features import report_features
from paylens.operators.forms import validate_forms, filter_valid_forms
from paylens.sources import model_store
from paylens.sources.catalog import read_table
from paylens.sources.folders import new_run_folder
from paylens.sources.lines import write_lines


def load_class_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Load the normalization rules for job titles, locations and education levels."""
    return RuleSet.from_table(read_table(spark, data_dir, "category_rules"))


def load_raw_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load raw reports with row ID, salary and ``columns`` (all form columns by default)."""
    reports_df = read_table(spark, data_dir, "salary_raw")
    return reports_df.select("row_id", *(columns or FORM_COLUMNS), SALARY)


def load_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw reports and upsert the submissions into them."""
    submissions_df = read_table(spark, data_dir, "salary_submissions")
    reports_df = load_raw_reports(spark, data_dir)
    out_dir = new_run_folder(spark, "feed")
    return with_submissions(reports_df, submissions_df, out_dir)


def load_imputed_reports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load labelled reports and impute missing values, without normalizing free text."""
    reports_df = load_raw_reports(spark, data_dir, *columns)
    return fill_missing_values(reports_df, FillValues.fit(reports_df))


def load_skill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load skills from labelled reports. The fill value is constant, so no fitting is needed."""
    return fill_missing_values(
        load_raw_reports(spark, data_dir, "skills"), FillValues()
    )


def load_titles_and_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned job titles and skills from labelled reports. No fitting is needed."""
    reports_df = load_raw_reports(spark, data_dir, "job_title", "skills")
    return clean(reports_df, FillValues(), load_class_rules(spark, data_dir))


def load_fills_and_rules(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[FillValues, RuleSet]:
    """Fit fill values for ``columns`` (all by default) and load category rules concurrently."""
    reports_df = load_raw_reports(spark, data_dir, *columns)
    tasks = [
        lambda: FillValues.fit(reports_df),
        lambda: load_class_rules(spark, data_dir),
    ]
    return tuple(run_concurrently(spark, tasks))


def load_clean_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load cleaned reports. Pass ``columns`` to prune unused columns from the scan."""
    fill_values, rules = load_fills_and_rules(spark, data_dir, *columns)
    return clean(load_raw_reports(spark, data_dir, *columns), fill_values, rules)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and salary label for each cleaned report."""
    return report_features(load_clean_reports(spark, data_dir), "row_id")


def load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Load features for the cleaned reports with their split and fold assignments."""
    return TrainingData.prepare(
        load_raw_reports(spark, data_dir), load_class_rules(spark, data_dir)
    )


def load_valid_profiles(
    spark: SparkSession, data_dir: str, metadata: Metadata
) -> DataFrame:
    """Load profiles that pass validation against the model metadata, with defaults filled in."""
    return filter_valid_forms(
        validate_forms(read_table(spark, data_dir, "profiles"), metadata)
    )


def load_profiles_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Release]:
    """Load valid profiles, repartitioned for multi-scenario scoring, and the deployed model."""
    release = model_store.load_deployed(spark, data_dir)
    return spread(load_valid_profiles(spark, data_dir, release.metadata)), release


def load_scored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid profiles with the deployed model's predicted salary and range."""
    release = model_store.load_deployed(spark, data_dir)
    return score(load_valid_profiles(spark, data_dir, release.metadata), release)


def extract_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived CSV lines unchanged to files in a new directory and return its path."""
    csv_dir = new_run_folder(spark, "csv")
    write_lines(read_table(spark, data_dir, "salary_csv_lines"), csv_dir)
    return csv_dir
