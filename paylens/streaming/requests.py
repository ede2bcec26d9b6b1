"""Streaming jobs for scoring requests, each of which contains a complete form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.execution import cached, scratch_table
from paylens.functions.times import utc_hour
from paylens.models.release import Release
from paylens.operators import advice
from paylens.operators.forms import (
    validate_forms,
    filter_invalid_forms,
    filter_valid_forms,
)
from paylens.sources.catalog import SCHEMAS
from paylens.sources.keyed_table import KeyedTable
from paylens.sources.tables import BatchTable
from paylens.streaming.base import StreamJob, deduplicate_messages

# Updates are cumulative per key, so the row with the highest request count is the latest.
_UPDATE_ORDER_COLUMNS = ("request_count",)


class ScoreRequestsStream(StreamJob):
    """Score each valid request exactly once with a salary, its range and recommended skills."""

    _ANSWER_SCHEMA = (
        "request_id bigint, profile_id bigint, requested_at timestamp, prediction_inr double, "
        "low_inr double, high_inr double, top_skills array<string>, top_gains_inr array<double>"
    )

    def __init__(self, spark: SparkSession, out_dir: str, release: Release):
        super().__init__(spark, out_dir)
        self.release = release
        self._answers = BatchTable(spark, f"{out_dir}/answers")
        self._quarantine = BatchTable(spark, f"{out_dir}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return validate_forms(
            deduplicate_messages(stream_df, "request_id"), self.release.metadata
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            responses = advice.recommend_skills(
                filter_valid_forms(batch_df), self.release
            )
            self._answers.write(
                responses.to(StructType.fromDDL(self._ANSWER_SCHEMA)), batch_id
            )
            self._quarantine.write(filter_invalid_forms(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return the scoring responses."""
        return self._answers.read(self._ANSWER_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the invalid requests with their validation errors."""
        return self._quarantine.read(
            f"{SCHEMAS['profile_requests']}, problems array<string>"
        )


class LatestScoresStream(StreamJob):
    """Maintain the prediction for each profile's latest valid form, seeded from saved profiles."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, out_dir: str, release: Release, profiles: DataFrame
    ):
        super().__init__(spark, out_dir)
        self.release, self.profiles = release, profiles
        schema = (
            "profile_id bigint, request_id bigint, requested_at timestamp, prediction_inr double, "
            "request_count bigint"
        )
        self._scores = KeyedTable(
            spark, f"{out_dir}/scores", schema, "profile_id", _UPDATE_ORDER_COLUMNS
        )

    def create_tables(self) -> None:
        if not self._scores.exists():
            # Seed rows have no request count, so any update supersedes them without a lookup.
            self._scores.create(
                self._scored(self.profiles).select("profile_id", "prediction_inr")
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        score_cols = ("requested_at", "request_id", "prediction_inr")
        scored = self._scored(stream_df.filter("profile_id IS NOT NULL")).select(
            "profile_id", *score_cols
        )
        return (
            deduplicate_messages(scored, "request_id")
            .groupBy("profile_id")
            .agg(
                F.max(F.struct(*score_cols)).alias("latest"),
                F.count("*").alias("request_count"),
            )
            .select("profile_id", "latest.*", "request_count")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._scores.has_ordered_base():
            self._scores.upsert(batch_df)
            return
        # Materialize the batch, or each read would load, update and commit the state store again.
        with scratch_table(batch_df) as updates:
            self._scores.upsert(updates)

    def result(self) -> DataFrame:
        """Return each profile's current prediction, its source request and the request count."""
        return self._scores.read().fillna({"request_count": 0})

    def _scored(self, forms: DataFrame) -> DataFrame:
        return advice.score(
            filter_valid_forms(validate_forms(forms, self.release.metadata)),
            self.release,
        )


class HourlyServingStream(StreamJob):
    """Track requests, invalid forms, floored predictions and the mean prediction per UTC hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str, release: Release):
        super().__init__(spark, out_dir)
        self.release = release
        schema = (
            "hour_start timestamp, request_count bigint, invalid_count bigint, "
            "floored_count bigint, mean_prediction_inr double"
        )
        self._hours = KeyedTable(
            spark, f"{out_dir}/hours", schema, "hour_start", _UPDATE_ORDER_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scored = advice.score(
            validate_forms(stream_df, self.release.metadata), self.release
        )
        hour_start = utc_hour("requested_at").alias("hour_start")
        requests = scored.select(
            "request_id", hour_start, "is_valid", "floored", "prediction_inr"
        )
        return (
            deduplicate_messages(requests, "request_id")
            .groupBy("hour_start")
            .agg(
                F.expr("count(*) AS request_count"),
                F.expr("count_if(NOT is_valid) AS invalid_count"),
                F.expr("count_if(is_valid AND floored) AS floored_count"),
                F.expr(
                    "avg(if(is_valid, prediction_inr, NULL)) AS mean_prediction_inr"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return the counts and mean prediction for each hour."""
        return self._hours.read()
