"""Upsert new and corrected reports into the persisted raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.catalog import SCHEMAS
from paylens.sources.key_filters import anti_join_keys
from paylens.sources.keyed_table import KeyedTable
from paylens.sources.tables import SnapshotTable, get_latest_per_key

# The latest submission per row takes precedence; reports with no submission sort as the oldest.
REPORT_VERSION_COLUMNS = ("submitted_at", "submission_id")


def get_report_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the raw table holding the latest report per ``row_id`` and its submission metadata."""
    schema = f"{SCHEMAS['salary_raw']}, submission_id bigint, submitted_at timestamp"
    return KeyedTable(
        spark, f"{out_dir}/reports", schema, "row_id", REPORT_VERSION_COLUMNS
    )


def with_submissions(
    reports: DataFrame, submissions: DataFrame, out_dir: str
) -> DataFrame:
    """Return a view of the latest report per ``row_id`` without rewriting ``reports``.

    Only the latest submissions are materialized, so the feed is deduplicated once rather than on
    every read, and Spark has size statistics when choosing a join strategy.
    """
    latest_df = get_latest_per_key(
        submissions, "row_id", REPORT_VERSION_COLUMNS
    ).select(*reports.columns)
    snapshot_df = SnapshotTable(
        reports.sparkSession, f"{out_dir}/latest_submissions"
    ).write(latest_df)
    return anti_join_keys(reports, snapshot_df.select("row_id")).unionByName(
        snapshot_df
    )


def split_by_arrival_time(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a feed into equal ``received_at`` intervals using filters that can be pushed down."""
    arrival_micros = F.unix_micros("received_at")
    min_micros, max_micros = feed.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return []
    interval_micros = (max_micros - min_micros) // batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + i * interval_micros))
        for i in range(batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        feed.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def merge_submissions(
    reports: DataFrame, submissions: DataFrame, out_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert submissions in batches, initializing the table from ``reports`` if it doesn't exist.

    No rows are cleaned or deleted. Batches can be replayed, interrupted or applied out of order.
    """
    table = get_report_table(reports.sparkSession, out_dir)
    if not table.exists():
        table.create(reports)
    for batch in split_by_arrival_time(submissions, batches):
        table.upsert(batch)
    return table.read()
