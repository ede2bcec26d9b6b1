import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from paylens import execution
from paylens.sources.folders import get_shared_folder
from tests.support import assert_same_rows, table


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(execution.TooManyRowsError, match="more than 3 ids"):
        execution.collect_bounded(spark.range(4), 3, "ids")


@pytest.mark.parametrize(("rows", "hinted"), [(5, True), (6, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, rows, hinted
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 5)
    lookup_df = execution.materialize_lookup_table(spark.range(rows))
    lookup_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert_same_rows(lookup_df, spark.range(rows))


def test_join_group_summary_matches_null_keys(spark):
    df = table(spark, "k string, x int", [("a", 1), (None, 2), ("b", 3)])
    summary_df = table(spark, "k string, y int", [("a", 10), (None, 20)])
    assert_same_rows(
        execution.join_group_summary(df, summary_df, ["k"]),
        [("a", 1, 10), (None, 2, 20)],
    )


def test_join_group_summary_without_keys(spark):
    df = table(spark, "x int", [1, 2])
    assert_same_rows(
        execution.join_group_summary(df, table(spark, "y int", [7]), []),
        [(1, 7), (2, 7)],
    )
    assert execution.join_group_summary(df, table(spark, "y int", []), []).isEmpty()


def test_scratch_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with execution.scratch_table(spark.range(10)) as scratch_df:
        files = [urlparse(uri).path for uri in scratch_df.inputFiles()]
        assert scratch_df.count() == 10
    assert all(
        path.startswith(urlparse(get_shared_folder(spark)).path) for path in files
    )
    assert not any(map(os.path.exists, files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert execution.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
