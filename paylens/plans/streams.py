"""Queries that run a streaming job over all available input and return its persisted output.

Rerunning a query with the same ``out_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import FillValues
from paylens.plans.inputs import (
    load_class_rules,
    extract_csv_files,
    load_fills_and_rules,
    load_raw_reports,
)
from paylens.sources.catalog import read_table, stream_table
from paylens.sources.folders import new_run_folder
from paylens.sources.lines import stream_lines
from paylens.sources.model_store import load_deployed, load_for_serving
from paylens.sources.tables import SnapshotTable
from paylens.streaming.files import CsvIngestStream
from paylens.streaming.requests import (
    ScoreRequestsStream,
    HourlyServingStream,
    LatestScoresStream,
)
from paylens.streaming.submissions import (
    CityMeansStream,
    CleanSubmissionsStream,
    DailyErrorStream,
    SkillCountsStream,
)


def _load_cleaning_params(
    spark: SparkSession, data_dir: str, out_dir: str
) -> tuple[FillValues, RuleSet]:
    """Load fill values and category rules. Fill values are fitted and saved on the first run."""
    snapshot = SnapshotTable(spark, f"{out_dir}/fill_values")
    if snapshot.exists():
        return FillValues.from_table(snapshot.read()), load_class_rules(spark, data_dir)
    fill_values, rules = load_fills_and_rules(spark, data_dir)
    snapshot.write(fill_values.to_table(spark))
    return fill_values, rules


def stream_ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file exactly once as it arrives and maintain an audit log of its lines."""
    job = CsvIngestStream(spark, new_run_folder(spark, "ingest"), by_header=False)
    return job.catch_up(
        stream_lines(spark, extract_csv_files(spark, data_dir))
    ).result()


def stream_clean_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming reports using fill values fitted on the training data."""
    out_dir = out_dir or new_run_folder(spark, "clean-submissions")
    job = CleanSubmissionsStream(
        spark, out_dir, *_load_cleaning_params(spark, data_dir, out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "salary_submissions")).result()


def stream_city_salary_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each city's mean salary as reports are upserted."""
    out_dir = out_dir or new_run_folder(spark, "city-means")
    fill_values, rules = _load_cleaning_params(spark, data_dir, out_dir)
    job = CityMeansStream(
        spark, out_dir, load_raw_reports(spark, data_dir), fill_values, rules
    )
    return job.catch_up(stream_table(spark, data_dir, "salary_submissions")).result()


def stream_skill_token_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update skill token counts as reports are upserted."""
    out_dir = out_dir or new_run_folder(spark, "skill-counts")
    job = SkillCountsStream(spark, out_dir, load_raw_reports(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "salary_submissions")).result()


def stream_daily_model_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the deployed model's daily error on incoming reports."""
    out_dir = out_dir or new_run_folder(spark, "daily-error")
    fill_values, rules = _load_cleaning_params(spark, data_dir, out_dir)
    job = DailyErrorStream(
        spark, out_dir, load_deployed(spark, data_dir), fill_values, rules
    )
    return job.catch_up(stream_table(spark, data_dir, "salary_submissions")).result()


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a predicted salary, range and top skill recommendations for each scoring request."""
    out_dir = out_dir or new_run_folder(spark, "answers")
    job = ScoreRequestsStream(spark, out_dir, load_for_serving(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "profile_requests")).result()


def stream_latest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one predicted salary per profile, based on its latest valid form."""
    out_dir = out_dir or new_run_folder(spark, "latest-scores")
    profiles_df = read_table(spark, data_dir, "profiles")
    job = LatestScoresStream(
        spark, out_dir, load_deployed(spark, data_dir), profiles_df
    )
    return job.catch_up(stream_table(spark, data_dir, "profile_requests")).result()


def stream_hourly_serving_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track hourly serving metrics: requests, invalid forms, floored and mean predictions."""
    out_dir = out_dir or new_run_folder(spark, "hourly-stats")
    job = HourlyServingStream(spark, out_dir, load_deployed(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "profile_requests")).result()
