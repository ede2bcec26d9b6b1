from pyspark.sql import DataFrameWriter

from paylens.jobs.clean_table import CleanTable
from paylens.operators.categories import RuleSet
from paylens.plans.cleaning import refresh_clean_table
from paylens.plans.cleaning_sql import REFRESH_CLEAN_TABLE
from paylens.sources.catalog import SCHEMAS
from tests.support import assert_same_rows, lost_once, run_sql, table


def reports(spark, rows):
    """Build synthetic reports from (row ID, experience, salary) tuples."""
    records = [
        (row_id, None, years, "PhD", "Pune", None, salary)
        for row_id, years, salary in rows
    ]
    return table(spark, SCHEMAS["salary_raw"], records)


def test_large_refresh_avoids_full_table_sort(
    spark, small_dir, monkeypatch, capsys, many_keys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert_same_rows(
        refresh_clean_table(spark, small_dir), run_sql(REFRESH_CLEAN_TABLE, small_dir)
    )
    plan_lines = capsys.readouterr().out.splitlines()
    filter_joins = [
        line for line in plan_lines if "LeftSemi" in line or "LeftAnti" in line
    ]
    assert filter_joins and all("ShuffledHashJoin" in line for line in filter_joins)


def test_row_counts_require_no_extra_scan(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def make_tracked_reports(years):
        df = reports(spark, [(1, years, 5.0), (2, None, 6.0), (3, 9.0, None)])
        return df.mapInArrow(count_rows, df.schema)

    clean_table = CleanTable(spark, str(tmp_path))
    clean_table.build(make_tracked_reports(1.0), RuleSet.standard())
    assert rows_read.value == 2 * 3

    rows_read.value = 0
    changes_df = clean_table.refresh(
        make_tracked_reports(4.0), table(spark, "row_id bigint", [1])
    )
    assert rows_read.value == 3 * 3
    assert_same_rows(
        changes_df.select("row_id", "experience_years"), [(1, 4.0), (2, 4.0)]
    )


def test_row_counts_include_dirty_reports_despite_task_retries(spark, tmp_path):
    dirty_rows = [
        (None, None, 5.0),
        (2, None, 6.0),
        (2, None, 6.0),
        (3, None, float("nan")),
    ]
    clean_table = CleanTable(spark, str(tmp_path))
    clean_table.build(
        lost_once(reports(spark, [(1, 1.0, 5.0), *dirty_rows[1:]])), RuleSet.standard()
    )
    assert clean_table.row_counts().collect() == [(4, 3, 1)]

    current_df = lost_once(
        reports(spark, [(1, 4.0, 5.0), (4, None, None), *dirty_rows])
    )
    changes_df = clean_table.refresh(
        current_df, table(spark, "row_id bigint", [1, 1, 4, 99, None])
    )
    assert_same_rows(
        changes_df.select("row_id", "change_type"),
        [(1, "update"), *[(2, "update")] * 2],
    )
    assert clean_table.row_counts().collect() == [(6, 4, 2)]


def test_row_counts_are_zero_for_empty_input(spark, tmp_path):
    clean_table = CleanTable(spark, str(tmp_path))
    empty_df = reports(spark, [])
    assert clean_table.build(empty_df, RuleSet.standard()).isEmpty()
    assert clean_table.row_counts().collect() == [(0, 0, 0)]
    assert clean_table.refresh(empty_df, empty_df).isEmpty()
    assert clean_table.row_counts().collect() == [(0, 0, 0)]
