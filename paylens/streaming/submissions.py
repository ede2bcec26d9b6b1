"""Streaming jobs for new and corrected salary reports.

All jobs clean with pre-fitted fill values, which are never updated from the stream.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.domain import REPORT_COLUMNS, SALARY
from paylens.execution import cached
from paylens.functions.numbers import is_finite, magnitude_bucket, to_lpa
from paylens.functions.times import utc_date
from paylens.jobs.submissions import REPORT_VERSION_COLUMNS
from paylens.models.release import Release
from paylens.operators.categories import RuleSet, classify
from paylens.operators.cleaning import FillValues, clean, fill_missing_values
from paylens.operators.features import report_features
from paylens.operators.imputation import impute
from paylens.operators.metrics import regression_metrics
from paylens.operators.tokens import token_counts
from paylens.sources.catalog import REPORT_SCHEMA
from paylens.sources.keyed_table import KeyedTable
from paylens.sources.tables import BatchTable, SnapshotTable, get_latest_per_key
from paylens.streaming.base import StreamJob, deduplicate_messages

_MESSAGE_SCHEMA = "submission_id bigint, row_id bigint, submitted_at timestamp"


class CleanSubmissionsStream(StreamJob):
    """Append each labelled submission to a clean table exactly once, even if it is superseded."""

    def __init__(
        self, spark: SparkSession, out_dir: str, fills: FillValues, rules: RuleSet
    ):
        super().__init__(spark, out_dir)
        self.fills, self.rules = fills, rules
        self._clean = BatchTable(spark, f"{out_dir}/clean")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        cleaned = clean(stream_df, self.fills, self.rules)
        reports = cleaned.select(
            "submission_id", "row_id", "submitted_at", *REPORT_COLUMNS
        )
        return deduplicate_messages(reports, "submission_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._clean.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the cleaned submissions."""
        return self._clean.read(f"{_MESSAGE_SCHEMA}, {REPORT_SCHEMA}")


class CurrentReportsStream(StreamJob):
    """Maintain totals over the latest report per row id, across ``reports`` and later submissions.

    Updates are incremental: each batch looks up the reports it supersedes, subtracts them from
    the totals and adds the new ones, so the cost is proportional to the batch size.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, reports: DataFrame, value_schema: str
    ):
        super().__init__(spark, out_dir)
        self.reports = reports
        schema = f"{_MESSAGE_SCHEMA}, {value_schema}"
        self._current = KeyedTable(
            spark, f"{out_dir}/current", schema, "row_id", REPORT_VERSION_COLUMNS
        )

    @abstractmethod
    def narrowed(self, reports: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Project every report to ``passthrough_cols`` and the columns needed for the totals."""

    @abstractmethod
    def update_totals(self, removed: DataFrame, added: DataFrame, version: int) -> None:
        """Write the given version of the totals, unless it already exists."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.narrowed(stream_df, "row_id", *REPORT_VERSION_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the totals first. If they exist on a replay, the upsert may also have run, and the
        # superseded reports could no longer be looked up. The upsert itself is idempotent.
        with cached(
            get_latest_per_key(batch_df, "row_id", REPORT_VERSION_COLUMNS)
        ) as updates:
            with cached(self._current.lookup(updates)) as existing:
                latest = get_latest_per_key(
                    existing.unionByName(updates), "row_id", REPORT_VERSION_COLUMNS
                )
                self.update_totals(existing, latest, batch_id + 1)
            self._current.upsert(updates)

    def _store_reports(self) -> DataFrame:
        return self._current.create(self.narrowed(self.reports, "row_id"))


class SkillCountsStream(CurrentReportsStream):
    """Maintain mention counts per skill token. Each batch upserts only the counts that changed."""

    def __init__(self, spark: SparkSession, out_dir: str, reports: DataFrame):
        super().__init__(spark, out_dir, reports, f"skills string, {SALARY} double")
        schema = "token string, mentions bigint, version bigint"
        self._counts = KeyedTable(
            spark, f"{out_dir}/counts", schema, "token", ("version",)
        )

    def create_tables(self) -> None:
        if not self._counts.exists():
            self._counts.create(self._mentions(self._store_reports()))

    def narrowed(self, reports: DataFrame, *passthrough_cols: str) -> DataFrame:
        return reports.select(*passthrough_cols, "skills", SALARY)

    def update_totals(self, removed: DataFrame, added: DataFrame, version: int) -> None:
        retractions = self._mentions(removed).selectExpr("token", "-mentions")
        deltas = self._mentions(added).union(retractions)
        net_deltas = deltas.groupBy("token").agg(F.sum("mentions").alias("change"))
        with cached(net_deltas.filter("change != 0")) as changes:
            joined = changes.join(self._counts.lookup(changes), "token", "left")
            pending = joined.filter(F.zeroifnull("version") < version)
            mentions = F.zeroifnull("mentions") + F.col("change")
            self._counts.upsert(
                pending.withColumns({"mentions": mentions, "version": F.lit(version)})
            )

    def result(self) -> DataFrame:
        """Return the mention count per token across current reports that have a salary."""
        return self._counts.read().filter("mentions > 0").drop("version")

    @staticmethod
    def _mentions(reports: DataFrame) -> DataFrame:
        return token_counts(fill_missing_values(reports, FillValues()), "skills")


class CityMeansStream(CurrentReportsStream):
    """Maintain the mean salary per city.

    Totals are bucketed by magnitude, so that an extreme outlier leaves no floating-point rounding
    error behind once it has been corrected.
    """

    _MEANS_SCHEMA = (
        "location string, row_count bigint, mean_lpa double, "
        "totals array<struct<band: bigint, row_count: bigint, pay: double>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        reports: DataFrame,
        fills: FillValues,
        rules: RuleSet,
    ):
        super().__init__(spark, out_dir, reports, f"location string, {SALARY} double")
        self.fills, self.rules = fills, rules
        self._means = SnapshotTable(spark, f"{out_dir}/means")

    def create_tables(self) -> None:
        if not self._means.exists():
            self._means.write(self._summed(self._entries(self._store_reports(), 1)), 0)

    def update_totals(self, removed: DataFrame, added: DataFrame, version: int) -> None:
        if self._means.latest()[0] < version:
            totals = self._means.read(self._MEANS_SCHEMA).select(
                "location", F.inline("totals")
            )
            combined = totals.union(self._entries(removed, -1)).union(
                self._entries(added, 1)
            )
            self._means.write(self._summed(combined), version)

    def result(self) -> DataFrame:
        """Return the current report count and mean salary for each city."""
        return self._means.read(self._MEANS_SCHEMA).drop("totals")

    def narrowed(self, reports: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Assign the city. Keep reports without a salary, as they still supersede older ones."""
        imputed = impute(
            reports.select(*passthrough_cols, "location", SALARY),
            self.fills.by_column(),
        )
        return classify(imputed, self.rules)

    @staticmethod
    def _entries(reports: DataFrame, sign: int) -> DataFrame:
        return reports.filter(is_finite(SALARY)).select(
            "location",
            magnitude_bucket(SALARY, per_octave=1 / 8).alias("band"),
            F.lit(sign).alias("row_count"),
            (F.col(SALARY) * sign).alias("pay"),
        )

    @staticmethod
    def _summed(entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy("location", "band")
            .agg(F.sum("row_count").alias("row_count"), F.sum("pay").alias("pay"))
            .filter("row_count > 0")
            .groupBy("location")
            .agg(
                F.sum("row_count").alias("row_count"),
                to_lpa(F.expr("sum(pay) / sum(row_count)")).alias("mean_lpa"),
                F.collect_list(F.struct("band", "row_count", "pay")).alias("totals"),
            )
        )


class DailyErrorStream(StreamJob):
    """Track a model's error on the submissions of each UTC day against its error at release."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        release: Release,
        fills: FillValues,
        rules: RuleSet,
    ):
        super().__init__(spark, out_dir)
        self.release = release
        self.fills = fills
        self.rules = rules
        schema = (
            "report_date date, row_count bigint, mean_residual double, mae double, rmse double, "
            "mae_ratio double"
        )
        # A day's report count only increases, so the row with the highest count is the latest.
        self._days = KeyedTable(
            spark, f"{out_dir}/days", schema, "report_date", ("row_count",)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports = clean(stream_df, self.fills, self.rules)
        dated_reports = reports.withColumn("report_date", utc_date("submitted_at"))
        features = report_features(dated_reports, "submission_id", "report_date")
        predictions = self.release.transform(
            deduplicate_messages(features, "submission_id")
        )
        metrics = regression_metrics(
            predictions, SALARY, "prediction", ["report_date"]
        ).drop("r2")
        return metrics.withColumn(
            "mae_ratio", F.try_divide("mae", F.lit(self.release.metadata.mae))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return the report count and model error metrics for each day."""
        return self._days.read()
