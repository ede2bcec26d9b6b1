"""Build and incrementally refresh the persisted clean table."""

import logging
import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.domain import REPORT_COLUMNS, SALARY
from paylens.execution import run_concurrently, create_local_table, scratch_table
from paylens.functions.numbers import is_finite, to_lpa
from paylens.operators.categories import RuleSet
from paylens.operators.changes import find_changes
from paylens.operators.cleaning import FillValues, clean
from paylens.operators.profiling import normalize_missing_values
from paylens.sources.catalog import SCHEMAS
from paylens.sources.key_filters import semi_join_keys
from paylens.sources.keyed_table import KeyedTable
from paylens.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class CleanTable:
    """Cleaned reports, persisted with their fill values, category rules and row counts."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        schema = f"{SCHEMAS['salary_raw']}, salary_lpa double, change_type string, version bigint"
        self._rows = KeyedTable(
            spark, f"{out_dir}/clean", schema, "row_id", ("version",)
        )
        self._fills = SnapshotTable(spark, f"{out_dir}/fill_values")
        self._rules = SnapshotTable(spark, f"{out_dir}/category_rules")
        self._counts = SnapshotTable(spark, f"{out_dir}/row_counts")
        self._changes = SnapshotTable(spark, f"{out_dir}/changes")

    def read(self) -> DataFrame:
        """Return the cleaned reports, excluding deleted rows."""
        active_df = self._rows.read().filter("change_type IS DISTINCT FROM 'delete'")
        return active_df.drop("change_type", "version")

    def fill_values(self) -> FillValues:
        """Return the fill values used to impute missing data."""
        return FillValues.from_table(self._fills.read(FillValues.SCHEMA))

    def row_counts(self) -> DataFrame:
        """Return the number of reports read, kept and dropped by the last build or refresh."""
        return self._counts.read()

    def build(self, reports: DataFrame, rules: RuleSet) -> DataFrame:
        """Clean the reports, overwrite the table and return its new contents."""
        reports = reports.select("row_id", *REPORT_COLUMNS)
        fills = FillValues.fit(reports)
        observation = Observation()
        self._rows.create(
            clean(
                reports.observe(observation, F.count("*").alias("reports")),
                fills,
                rules,
            )
        )
        self._record(observation.get["reports"], fills, rules)
        return self.read()

    def refresh(self, reports: DataFrame, changed_keys: DataFrame) -> DataFrame:
        """Refit the fill values on the current reports, then apply and return the changes.

        ``changed_keys`` contains the ``row_id`` of every report inserted, updated or deleted since
        the last build or refresh. Only those rows, plus rows whose imputed values have changed,
        are compared and rewritten. Changing the rules requires a full :meth:`build`.
        """
        rules = RuleSet.from_table(self._rules.read(SCHEMAS["category_rules"]))
        fills = FillValues.fit(reports)
        with scratch_table(self._count_by_refilled_id(reports, fills)) as counts:
            (rows_read,) = counts.agg(F.zeroifnull(F.sum("count"))).first()
            ids = (
                changed_keys.select("row_id")
                .union(counts.select("row_id").dropna())
                .distinct()
            )
            with scratch_table(ids) as candidate_ids:
                old_df = self._rows.lookup(candidate_ids).filter(
                    "change_type IS DISTINCT FROM 'delete'"
                )
                new_df = clean(semi_join_keys(reports, candidate_ids), fills, rules)
                changes = self._changes.write(
                    find_changes(old_df, new_df, "row_id", REPORT_COLUMNS)
                )
        if not changes.isEmpty():
            version = F.lit(self._changes.latest()[0])
            extra_columns = {"salary_lpa": to_lpa(SALARY), "version": version}
            self._rows.upsert(changes.withColumns(extra_columns))
        self._record(rows_read, fills, rules)
        return changes

    def _count_by_refilled_id(self, reports: DataFrame, fills: FillValues) -> DataFrame:
        """Find labelled reports that need re-imputation and count all reports in a single scan.

        All other reports are grouped under a null ``row_id``, which shuffles one row per task.
        """
        needs_reimputation = is_finite(SALARY) & self._has_refilled_gap(reports, fills)
        return reports.groupBy(
            F.when(needs_reimputation, F.col("row_id")).alias("row_id")
        ).count()

    def _has_refilled_gap(self, reports: DataFrame, fills: FillValues) -> Column:
        old_fills = self.fill_values().by_column()
        normalized_columns = normalize_missing_values(reports)
        changed_columns = [
            name
            for name, value in fills.by_column().items()
            if value != old_fills[name]
        ]
        return reduce(
            operator.or_,
            [F.isnull(normalized_columns[name]) for name in changed_columns],
            F.lit(False),
        )

    def _record(self, rows_read: int, fills: FillValues, rules: RuleSet) -> None:
        """Write table metadata. Runs after the data write so a failed refresh can be retried."""
        rows_kept = fills.labelled_rows
        log.info(
            "Dropped %d of %d reports for lack of a salary.",
            rows_read - rows_kept,
            rows_read,
        )
        counts = {
            "rows_read": rows_read,
            "rows_kept": rows_kept,
            "rows_dropped": rows_read - rows_kept,
        }
        schema = ", ".join(f"{name} bigint" for name in counts)
        tables = [
            (self._fills, fills.to_table(self.spark)),
            (self._rules, rules.to_table(self.spark)),
            (self._counts, create_local_table(self.spark, [counts], schema)),
        ]
        run_concurrently(
            self.spark, [partial(table.write, df.coalesce(1)) for table, df in tables]
        )
