"""Shared setup for streaming jobs: checkpointing, triggers and an idempotent sink."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylens.sources.folders import get_stream_checkpoint_path

# Deduplication state holds every message id, which is too much for the JVM heap. These defaults
# apply unless the session overrides them.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_messages(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by message id.

    There is no watermark, because messages and their duplicates may arrive arbitrarily late. The
    state store holds only the ids, distributed evenly across the executors.
    """
    return stream_df.dropDuplicates([id_col])


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in ``out_dir``.

    The checkpoint is stored next to the tables and determines the content of each micro-batch.
    The last batch may be replayed after a restart, so :meth:`write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows that :meth:`write_batch` receives."""
        return stream_df

    def create_tables(self) -> None:
        """Create any tables required before the first batch, if they do not exist."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last written batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        self.create_tables()
        for name, default in _ROCKSDB_STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, default))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", get_stream_checkpoint_path(self.out_dir))
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()
        return self
