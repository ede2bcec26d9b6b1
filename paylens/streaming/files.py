"""Streaming ingestion of salary CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.jobs.ingest import IngestedReports
from paylens.sources.lines import number_lines
from paylens.sources.tables import BatchTable
from paylens.streaming.base import StreamJob

_LEDGER_SCHEMA = (
    "file_id bigint, file_path string, loaded_rows bigint, rejected_lines bigint, "
    "labelled_rows bigint, salary_sum double, last_row_id bigint"
)


class CsvIngestStream(StreamJob):
    """Append each file's reports to the typed table exactly once, and keep a per-file ledger."""

    def __init__(self, spark: SparkSession, out_dir: str, by_header: bool = True):
        super().__init__(spark, out_dir)
        self.by_header = by_header
        self.ingested = IngestedReports(spark, out_dir)
        self._ledger = BatchTable(spark, f"{out_dir}/ledger")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_row_id = self._last_row_id_before(batch_id) + 1
        ingested_df = self.ingested.store(
            number_lines(batch_df), batch_id, first_row_id, self.by_header
        )
        ledger_df = ingested_df.groupBy("file_id", "file_path").agg(
            F.expr("count_if(reason IS NULL) AS loaded_rows"),
            F.expr("count(reason) AS rejected_lines"),
            F.expr("count(salary_inr) FILTER (WHERE reason IS NULL) AS labelled_rows"),
            F.expr("sum(salary_inr) FILTER (WHERE reason IS NULL) AS salary_sum"),
            F.expr("max(row_id) AS last_row_id"),
        )
        self._ledger.write(ledger_df, batch_id)

    def ledger(self) -> DataFrame:
        """Return one row per ingested file or file part, with its path."""
        return self._ledger.read(_LEDGER_SCHEMA)

    def result(self) -> DataFrame:
        """Return each file's loaded, rejected and labelled line counts, and its mean salary."""
        counts = [
            F.sum(c).alias(c)
            for c in ("loaded_rows", "rejected_lines", "labelled_rows")
        ]
        mean_salary = F.expr(
            "try_divide(sum(salary_sum), sum(labelled_rows)) AS mean_salary_inr"
        )
        return self.ledger().groupBy("file_id").agg(*counts, mean_salary)

    def _last_row_id_before(self, batch_id: int) -> int:
        """Return the highest row id assigned before this batch, or 0 if there is none.

        Ids increase across batches, so only the latest earlier non-empty batch is needed.
        """
        earlier_paths = [
            path
            for version, path in self._ledger.finished().items()
            if version < batch_id
        ]
        for path in reversed(earlier_paths):
            ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(path)
            if last_row_id := ledger_df.agg(F.max("last_row_id")).first()[0]:
                return last_row_id
        return 0
