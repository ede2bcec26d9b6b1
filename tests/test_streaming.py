"""Streaming results match the batch queries regardless of batch boundaries, failures or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from paylens.jobs.ingest import ingest_csv
from paylens.plans import streams, streams_sql
from paylens.plans.ingestion_sql import INGEST_SALARY_CSV, REJECTED_CSV_LINES
from paylens.plans.inputs import load_fills_and_rules, load_raw_reports
from paylens.sources.catalog import SCHEMAS, read_table, stream_table
from paylens.sources.keyed_table import KeyedTable
from paylens.sources.lines import stream_lines
from paylens.sources.model_store import load_for_serving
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
from tests import made_up_tables
from tests.support import assert_same_rows, column, collect_as_dict, run_sql, table

FEEDS = {
    CleanSubmissionsStream: (
        "salary_submissions",
        streams_sql.STREAM_CLEAN_SUBMISSIONS,
    ),
    CityMeansStream: ("salary_submissions", streams_sql.STREAM_CITY_SALARY_MEANS),
    SkillCountsStream: ("salary_submissions", streams_sql.STREAM_SKILL_TOKEN_COUNTS),
    DailyErrorStream: ("salary_submissions", streams_sql.STREAM_DAILY_MODEL_ERROR),
    ScoreRequestsStream: ("profile_requests", streams_sql.STREAM_SCORE_REQUESTS),
    LatestScoresStream: ("profile_requests", streams_sql.STREAM_LATEST_SCORES),
    HourlyServingStream: ("profile_requests", streams_sql.STREAM_HOURLY_SERVING_STATS),
}


@pytest.fixture
def new_job(spark, awkward_dir, tmp_path):
    """Return a job factory that reuses one output directory to simulate restarts."""
    cleaning_args = load_fills_and_rules(spark, awkward_dir)
    release = load_for_serving(spark, awkward_dir)
    job_args = {
        CsvIngestStream: [False],
        CleanSubmissionsStream: cleaning_args,
        CityMeansStream: [load_raw_reports(spark, awkward_dir), *cleaning_args],
        SkillCountsStream: [load_raw_reports(spark, awkward_dir)],
        DailyErrorStream: [release, *cleaning_args],
        ScoreRequestsStream: [release],
        LatestScoresStream: [release, read_table(spark, awkward_dir, "profiles")],
        HourlyServingStream: [release],
    }
    return lambda job_cls: job_cls(spark, str(tmp_path / "out"), *job_args[job_cls])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a file to a table and streams the table one file per batch."""

    def append_file(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        made_up_tables.write_table(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table_name, rows
        )
        return stream_table(spark, str(tmp_path), table_name, max_batch_bytes=1)

    return append_file


def crash(*_):
    raise RuntimeError("power cut")


def crash_after_writing(job, stream_df):
    """Fail the job after a batch is written but before it is committed to the checkpoint."""
    write_batch = job.write_batch
    job.write_batch = lambda *args: crash(write_batch(*args))
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("kind", FEEDS)
def test_stream_matches_batch_query_after_restart_and_replay(
    new_job, deliver, awkward_dir, kind
):
    table_name, sql = FEEDS[kind]
    messages = made_up_tables.awkward()[table_name]
    new_job(kind).catch_up(deliver(table_name, messages[:90]))
    crash_after_writing(new_job(kind), deliver(table_name, messages[90:170]))
    stream_df = deliver(table_name, messages[170:])
    job = new_job(kind).catch_up(stream_df).catch_up(stream_df)
    assert_same_rows(job.result(), run_sql(sql, awkward_dir))

    if kind is ScoreRequestsStream:
        processed_ids = column(job.result(), "request_id") + column(
            job.quarantine(), "request_id"
        )
        assert sorted(processed_ids) == sorted({message[0] for message in messages})


def test_city_means_recover_from_partial_write_and_salary_outlier(
    new_job, deliver, monkeypatch
):
    def submit(submission_id, city, salary):
        timestamps = [made_up_tables.START] * 2
        report = (
            submission_id,
            9_999,
            *timestamps,
            None,
            None,
            None,
            city,
            None,
            salary,
        )
        return deliver("salary_submissions", [report])

    baseline = (
        new_job(CityMeansStream).catch_up(submit(1, "Pune", None)).result().toArrow()
    )
    stream_df = submit(2, "Pune", 1e30)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash)
        new_job(CityMeansStream).catch_up(stream_df)
    job = new_job(CityMeansStream).catch_up(stream_df)
    assert collect_as_dict(job.result(), "location", "mean_lpa")["Pune"] > 1e20

    job.catch_up(submit(3, "Chennai", 700_000.0))
    assert_same_rows(job.result().filter("location != 'Chennai'"), baseline)
    assert_same_rows(job.catch_up(submit(4, "Chennai", None)).result(), baseline)


def test_skill_counts_recover_from_partial_write(new_job, deliver, awkward_dir):
    table_name, sql = FEEDS[SkillCountsStream]
    stream_df = deliver(table_name, made_up_tables.awkward()[table_name])
    job = new_job(SkillCountsStream)
    update_totals = job.update_totals
    job.update_totals = lambda *args: crash(update_totals(*args))
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)
    assert_same_rows(
        new_job(SkillCountsStream).catch_up(stream_df).result(),
        run_sql(sql, awkward_dir),
    )


def test_duplicate_requests_are_scored_once(new_job, deliver):
    timestamps = [made_up_tables.START] * 2
    null_fields = [None] * 5
    request_ids = [7] * 30_000 + [8, 7, 9]
    stream_df = deliver(
        "profile_requests", [(i, None, *timestamps, *null_fields) for i in request_ids]
    )
    scores_df = new_job(ScoreRequestsStream).catch_up(stream_df).result()
    assert sorted(column(scores_df, "request_id")) == [7, 8, 9]


def make_default_requests(*id_pairs):
    """Build request rows with null form fields from (request_id, profile_id) pairs."""
    return [(*pair, *[made_up_tables.START] * 2, *[None] * 5) for pair in id_pairs]


def test_latest_scores_update_state_once_per_batch(new_job, deliver):
    job = new_job(LatestScoresStream)

    def run_and_count_state_updates(request_id):
        query = job.start(
            deliver("profile_requests", make_default_requests((request_id, 9_999)))
        )
        query.awaitTermination()
        return [
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        ]

    assert run_and_count_state_updates(2) == [1, 1]
    job._scores.compact()
    assert run_and_count_state_updates(1) == [1, 1]
    requested_df = job.result().filter("request_count > 0")
    assert_same_rows(
        requested_df.select("profile_id", "request_id", "request_count"),
        [(9_999, 2, 2)],
    )


def test_request_count_excludes_duplicates_and_null_profile_ids(
    spark, new_job, deliver
):
    job = new_job(LatestScoresStream)
    job.profiles = table(
        spark, SCHEMAS["profiles"], [(i, *[None] * 5) for i in (1, 1, 2)]
    )

    def process_requests(*id_pairs):
        job.catch_up(deliver("profile_requests", make_default_requests(*id_pairs)))
        return job.result().select("profile_id", "request_id", "request_count")

    assert_same_rows(process_requests(), [(1, None, 0), (1, None, 0), (2, None, 0)])
    counts_df = process_requests((7, 1), (7, 1), (8, None), (9, 3))
    assert_same_rows(counts_df, [(1, 7, 1), (2, None, 0), (3, 9, 1)])


def test_restarted_stream_reuses_initial_fill_values(spark, deliver, tmp_path):
    tables = made_up_tables.bare()
    blank_report = tables.pop("salary_submissions")[0][1:-1]
    for submission_id, city in enumerate(["Pune", "Noida"]):
        tables["salary_raw"] = [(1, None, None, None, city, None, 1.0)]
        data_dir = made_up_tables.write(tmp_path, tables)
        deliver("salary_submissions", [(submission_id, *blank_report, 1.0)])
        cleaned_df = streams.stream_clean_submissions(
            spark, data_dir, str(tmp_path / "out")
        )
    assert column(cleaned_df, "location") == ["Pune", "Pune"]


def test_csv_files_are_loaded_exactly_once(spark, new_job, awkward_dir, tmp_path):
    lines = made_up_tables.awkward()["salary_csv_lines"]

    def add_csv_files(*file_ids):
        for file_id in file_ids:
            partition_dir = tmp_path / "csv" / f"file_id={file_id}"
            partition_dir.mkdir(parents=True)
            text = "".join(
                f"{line}\n"
                for _, line_file_id, line in lines
                if line_file_id == file_id
            )
            (partition_dir / "reports.csv").write_bytes(text.encode())
        return stream_lines(spark, str(tmp_path / "csv"))

    new_job(CsvIngestStream).catch_up(add_csv_files(5))
    crash_after_writing(new_job(CsvIngestStream), add_csv_files(-3, 7))
    job = new_job(CsvIngestStream).catch_up(add_csv_files(6))
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_INGEST_CSV_FILES, awkward_dir)
    )
    quarantined_df = job.ingested.quarantine().drop("file_path")
    assert_same_rows(quarantined_df, run_sql(REJECTED_CSV_LINES, awkward_dir))
    assert_same_rows(
        job.ingested.reports().drop("row_id"), run_sql(INGEST_SALARY_CSV, awkward_dir)
    )
    row_ids = column(job.ingested.reports(), "row_id")
    assert len(set(row_ids)) == len(row_ids)
    with pytest.raises(ValueError, match="would repeat rows"):
        ingest_csv(spark, str(tmp_path / "csv"), job.out_dir)
