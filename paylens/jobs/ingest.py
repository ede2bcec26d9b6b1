"""Ingest folders of raw salary CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.execution import scratch_table
from paylens.operators.quantiles import with_cumulative_weight
from paylens.sources import folders
from paylens.sources.catalog import REPORT_SCHEMA
from paylens.sources.csv_files import (
    SALARY_CSV,
    parse_lines,
    split_by_header,
    typed_cells,
)
from paylens.sources.lines import number_lines, read_lines
from paylens.sources.tables import BatchTable, SnapshotTable


class IngestedReports:
    """The typed table of loaded reports and the quarantine table of rejected lines.

    They are two partitions of the same write, so lines are parsed once and both commit together.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._batches = BatchTable(spark, f"{out_dir}/lines")

    def store(
        self,
        lines: DataFrame,
        batch_id: int = 0,
        first_row_id: int = 1,
        by_header: bool = True,
    ) -> DataFrame:
        """Parse and write numbered lines, overwriting any existing batch with the same ID."""
        parsed_df = parse_lines(lines, SALARY_CSV, by_header).withColumns(
            {
                "row_id": F.col("line_id") + first_row_id,
                "line_text": F.when(F.isnotnull("reason"), F.col("line_text")),
                "outcome": F.when(F.isnull("reason"), "loaded").otherwise("rejected"),
            }
        )
        return self._batches.write(parsed_df, batch_id, partition_by=["outcome"])

    def reports(self) -> DataFrame:
        """Return the loaded reports, each with its unique, persisted ``row_id``."""
        schema = f"row_id bigint, file_id bigint, {REPORT_SCHEMA}"
        return self._batches.read(schema, "outcome=loaded")

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their source file and rejection reason."""
        schema = "file_id bigint, file_path string, line_text string, reason string"
        return self._batches.read(schema, "outcome=rejected")


def ingest_csv(
    spark: SparkSession, csv_dir: str, out_dir: str, by_header: bool = True
) -> IngestedReports:
    """Load all files in a folder. Reruns overwrite the previous load, so the job is idempotent.

    Fields are matched by name against each file's header. If ``by_header`` is false, they are
    matched by position, which saves a scan. ``row_id`` is the line number across the folder and
    is the same on any cluster.
    """
    if folders.exists(spark, folders.get_stream_checkpoint_path(out_dir)):
        raise ValueError(
            f"A stream writes to {out_dir}; a full load there would repeat rows."
        )
    ingested = IngestedReports(spark, out_dir)
    ingested.store(number_lines(read_lines(spark, csv_dir)), by_header=by_header)
    return ingested


def load_cells(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load files with any schema as typed cells and quarantine rejected lines under ``out_dir``.

    ``record_no`` is the zero-based record index within each file. It is computed with a
    distributed cumulative sum that splits large files across tasks.
    """
    with scratch_table(
        split_by_header(number_lines(read_lines(spark, csv_dir)))
    ) as lines:
        rejected_df = lines.filter("reason IS NOT NULL").drop("header", "fields")
        SnapshotTable(spark, f"{out_dir}/quarantine").write(rejected_df)
        valid_df = lines.filter("reason IS NULL").select(
            "file_id", "line_id", "header", "fields"
        )
        numbered_df = with_cumulative_weight(
            valid_df.withColumn("weight", F.lit(1)), ["file_id"], ["line_id"]
        )
    return typed_cells(numbered_df.withColumnRenamed("below", "record_no"), "record_no")
