"""Verify that job results are unchanged when each input task fails once mid-read and is retried."""

import pytest

from paylens.jobs.clean_table import CleanTable
from paylens.jobs.ingest import IngestedReports
from paylens.jobs.train import TrainingData
from paylens.models.boosting import BoostedTrees
from paylens.operators.categories import RuleSet
from paylens.operators.premiums import compute_peer_percentiles
from paylens.operators.sampling import train_rows
from paylens.plans import inputs
from paylens.sources.catalog import read_table
from tests.support import assert_same_rows, lost_once


def ingest(spark, data_dir, out_dir, source):
    ingested = IngestedReports(spark, out_dir)
    ingested.store(source(read_table(spark, data_dir, "salary_csv_lines")))
    return ingested.reports()


def clean(spark, data_dir, out_dir, source):
    reports_df = source(inputs.load_raw_reports(spark, data_dir))
    return CleanTable(spark, out_dir).build(reports_df, RuleSet.standard())


def train(spark, data_dir, out_dir, source):
    reports_df = source(inputs.load_raw_reports(spark, data_dir))
    features_df = TrainingData.prepare(reports_df, RuleSet.standard()).rows
    return BoostedTrees(rounds=12).fit(train_rows(features_df)).transform(features_df)


def rank(spark, data_dir, out_dir, source):
    reports_df = source(inputs.load_clean_reports(spark, data_dir))
    return compute_peer_percentiles(
        source(inputs.load_scored_profiles(spark, data_dir)), reports_df
    )


@pytest.mark.parametrize("job", [ingest, clean, train, rank])
def test_task_retries_do_not_drop_or_duplicate_rows(spark, small_dir, tmp_path, job):
    expected = job(spark, small_dir, str(tmp_path / "a"), lambda df: df)
    assert_same_rows(job(spark, small_dir, str(tmp_path / "b"), lost_once), expected)
