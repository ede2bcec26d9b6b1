import pytest

from paylens.jobs.train import TrainingData
from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import clean, labelled
from paylens.operators.features import report_features
from paylens.operators.sampling import HoldoutSplit
from tests.support import assert_same_rows

RULES = RuleSet.standard()


@pytest.fixture(scope="module")
def reports(spark):
    # Synthetic salary reports for testing.
    return spark.range(5_000).selectExpr(
        "id AS row_id",
        "get(array('data scientist', 'developer'), int(id % 3)) AS job_title",
        "double(nullif(id % 7, 3)) AS experience_years",
        "get(array('PhD', 'MSc', 'B.Tech'), int(id % 4)) AS education_level",
        "get(array('Pune', 'Delhi'), int(id % 3)) AS location",
        "get(array('SQL, Python', 'JavaScript', 'aws, Docker', ''), int(id % 5)) AS skills",
        "1e5 * nullif(id % 11, 0) AS salary_inr",
    )


def test_reports_are_read_once_to_fit_and_once_to_clean(spark, reports):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    data = TrainingData.prepare(reports.mapInArrow(count_rows, reports.schema), RULES)
    assert data.split == HoldoutSplit.draw(labelled(reports), "row_id")
    expected_df = data.split.assign(
        report_features(clean(reports, data.fills, RULES), "row_id")
    )
    assert data.rows.dtypes == expected_df.dtypes
    assert_same_rows(data.rows, expected_df)
    assert rows_read.value == 2 * reports.count()


def test_all_skill_flags_are_stored_in_one_column(spark, reports):
    prepared_df = TrainingData.prepare(reports, RULES).rows
    assert len(spark.read.parquet(*prepared_df.inputFiles()).columns) == len(
        reports.columns
    )
